"""Near duplicates by a chosen-path join on shingles of five words.

Every text becomes a sketch of 64 tokens: the least hash of its shingles under 64
hash functions, so that two texts share as large a part of their tokens as of their
shingles. Starting from all texts, sets are split again and again: a few tokens are
drawn, and texts that share a drawn token go on together. Which tokens are drawn
depends only on the path so far, so every text finds its own paths, and texts that
end on the same path form a small bucket. One run may part a similar pair, so runs
are repeated until the target recall is reached.

Texts of a bucket are compared by their sketches. Groups that hang together this way
are then compared exactly, shingle by shingle, all with all: links are counted where
they are found, never written out pair by pair. Large buckets and groups are cut
into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import row_hash, slices, split_words, stored, text_bytes, without
from stockroom.operators.components import connected_components

SHINGLE = 5
TOKENS = 64
DEPTH = 3
#: Texts and shingles in a block of a large bucket or group.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of a 64-bit number, from 1 on."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    data, offsets = text_bytes(words)
    base = 0x9E3779B97F4A7C15
    letters = mix(np.arange(1, 257, dtype=np.uint64))[data] * powers(base, len(data))
    total = np.concatenate([[np.uint64(0)], np.cumsum(letters, dtype=np.uint64)])
    back = powers(pow(base, -1, 1 << 64), int(offsets[-1]) + 1)
    return mix((total[offsets[1:]] - total[offsets[:-1]]) * back[offsets[:-1]])


def shingles(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the offsets of each text's. A shorter text is one run of all its words."""
    length = np.diff(offsets)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    at = np.arange(len(words))
    left = np.repeat(offsets[1:], length) - at
    total = np.zeros(len(words), np.uint64)
    for step in range(SHINGLE):
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(left > step, padded[step : step + len(words)], np.uint64(0))
    kept = (left >= SHINGLE) | (at == np.repeat(offsets[:-1], length))
    count = np.concatenate([[0], np.cumsum(kept)])
    return mix(total[kept]), count[offsets]


def sketches(hashes: np.ndarray, starts: np.ndarray, seed: int = 1) -> np.ndarray:
    """The 64 tokens of each text; ``starts`` are the first shingles of texts that have some."""
    random = np.random.default_rng(seed)
    columns = [np.minimum.reduceat((hashes * factor) >> np.uint64(32), starts).astype(np.uint32)
               for factor in random.integers(1, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)]
    return np.stack(columns, axis=1)


def runs_needed(recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the least similarity has met with probability ``recall``.

    Such a pair shares one drawn token on average at each split, so it survives as a line of descent with one child on average.
    """
    survival = 1.0
    for _ in range(depth):
        survival = 1 - math.exp(-survival)
    return math.ceil(math.log(1 - recall) / math.log(1 - survival))


def paths(tokens: np.ndarray, runs: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all paths: the row of ``tokens`` and the path's number. Splits recurse to the full depth."""
    row = np.tile(np.arange(len(tokens)), runs)
    path = np.repeat(mix(np.arange(1, runs + 1, dtype=np.uint64)), len(tokens))
    column = mix(np.arange(1001, 1001 + TOKENS, dtype=np.uint64))
    drawn = np.uint64(int(2.0**64 / (similarity * TOKENS)))
    for _ in range(DEPTH):
        parent, token = np.nonzero(mix(path[:, None] ^ column[None, :]) < drawn)
        row = row[parent]
        path = mix(path[parent] * np.uint64(3) + column[token] + tokens[row, token])
    return row, path


def signatures(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Per row: doc_id, row hash, text_hash, ``key`` (equal for equal words), n_shingles, sketch and paths. Rows without a word: no key."""
    runs = runs_needed(recall)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = split_words(batch.column("text"))
            hashes = word_hashes(words)
            parts, ends = shingles(hashes, offsets)
            filled = np.flatnonzero(np.diff(offsets))
            keys: list[bytes | None] = [None] * batch.num_rows
            sketch: list[bytes | None] = [None] * batch.num_rows
            lists = np.zeros(batch.num_rows + 1, np.int64)
            found = np.zeros(0, np.int64)
            if len(filled):
                place = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
                longest = int(place.max()) + 1
                halves = [np.add.reduceat(mix(hashes + np.uint64(i)) * powers(base, longest)[place], offsets[:-1][filled])
                          for i, base in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))]
                tokens = sketches(parts, ends[:-1][filled])
                row, path = paths(tokens, runs, similarity)
                order = np.argsort(row, kind="stable")
                found = path[order].view(np.int64)
                lists[filled + 1] = np.bincount(row, minlength=len(filled))
                for i, key, token in zip(filled, np.stack(halves, axis=1), tokens, strict=True):
                    keys[i], sketch[i] = key.tobytes(), token.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row"), batch.column("text_hash"), pa.array(keys, pa.binary()), pa.array(np.diff(ends)), pa.array(sketch, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.cumsum(lists).astype(np.int32)), pa.array(found)),
            ], ["doc_id", "row", "text_hash", "key", "n_shingles", "sketch", "paths"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_hash().alias("row"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {ids}, row long, text_hash long, key binary, n_shingles long, sketch binary, paths array<long>")


def in_groups(rows: DataFrame, by: list[str], work: Callable[[pa.Table], tuple], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each value of ``by``; it returns arrays for the columns of ``schema``.

    Groups of a partition stream through one after another, so only one is held at a time.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            key = np.stack([table[c].to_numpy() for c in by], axis=1)
            edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
            for a, b in zip(edges, edges[1:], strict=False):
                if b > a:
                    if held and tuple(key[a]) != last:
                        yield pa.RecordBatch.from_arrays(list(work(pa.concat_tables(held))), names)
                        held = []
                    last = tuple(key[a])
                    held.append(table.slice(a, b - a))
        if held:
            yield pa.RecordBatch.from_arrays(list(work(pa.concat_tables(held))), names)

    return rows.repartition(*by).sortWithinPartitions(*by).mapInArrow(run, schema)


def in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Repeat each row for every pair of blocks it belongs to: ``block``, and the pair as ``low`` and ``high``."""
    rows = rows.withColumn("blocks", blocks.cast("int")).withColumn("block", F.pmod(F.xxhash64("key", group), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def roots(linked: np.ndarray) -> np.ndarray:
    """For each member of a linked matrix, the first member of its component."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            reached = linked[i].copy()
            reached[i] = True
            fresh = reached
            while fresh.any():
                fresh = linked[fresh].any(axis=0) & ~reached
                reached |= fresh
            root[reached] = i
    return root


def alike(bucket: pa.Table, least: float) -> tuple[pa.Array, pa.Array]:
    """Edges that join all texts of a bucket whose sketches agree in the part ``least``."""
    tokens = np.stack([np.frombuffer(s, np.uint32) for s in bucket["sketch"].to_pylist()])
    linked = np.stack([(tokens == one).sum(axis=1) >= least * TOKENS for one in tokens])
    root = roots(linked)
    at = np.flatnonzero(root != np.arange(len(root)))
    keys = bucket["key"].combine_chunks()
    return keys.take(pa.array(at)), keys.take(pa.array(root[at]))


def shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common shingles of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    code, owner = number[code[times[code] > 1]], owner[times[code] > 1]
    order = np.argsort(code)
    code, owner = code[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        a, b = np.searchsorted(code, [first, first + 4096])
        dense = np.zeros((len(sets), 4096), np.float32)
        dense[owner[a:b], code[a:b] - first] = 1
        total += dense @ dense.T
    return total


def links(group: pa.Table, similarity: float) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text of a pair of blocks: its links across the pair, and the first text that it hangs together with."""
    sets = [np.asarray(s.values) for s in group["shingles"].combine_chunks()]
    size = np.array([len(s) for s in sets], np.float32)
    common = shared(sets)
    linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    block = group["block"].to_numpy()
    if group["low"][0].as_py() != group["high"][0].as_py():
        linked &= block[:, None] != block[None, :]  # pairs inside a block are counted once, in its own task
    keys = group["key"].combine_chunks()
    return keys, pa.array(linked.sum(axis=1)), keys.take(pa.array(roots(linked)))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Per row: doc_id, row hash, ``class_id``, ``n_links`` and ``kept_row``.

    Documents of equal words share a class, and so do those linked, directly or through others, by a Jaccard
    similarity of at least ``similarity`` over shingles of five words. ``class_id`` is the least doc_id of the class,
    and ``n_links`` the number of different texts that a document is linked to; copies of one text count once.
    ``kept_row`` is the row hash of the document that stands for the class: that with the least id, or the least hash where ids are missing.

    Null and empty texts are alone in their class. Repeated rows are copies. Further columns are ignored.
    """
    rows = stored(signatures(docs, similarity, recall), "signatures")
    texts = stored(rows.where(F.col("key").isNotNull()).dropDuplicates(["key"]).drop("doc_id", "row"), "texts")

    ends = texts.select("key", F.explode("paths").alias("path"))
    met = ends.groupBy("path").count().where("count > 1")
    members = in_blocks(ends.join(met, "path"), "path", F.ceil(F.col("count") / BLOCK_TEXTS)).join(texts.select("key", "sketch"), "key")
    noise = 3 * math.sqrt(similarity * (1 - similarity) / TOKENS)
    edges = in_groups(members.select("path", "low", "high", "key", "sketch"), ["path", "low", "high"],
                      lambda bucket: alike(bucket, similarity - noise), "a binary, b binary")
    groups = stored(connected_components(edges), "candidate-groups").join(texts.select(F.col("key").alias("node"), "text_hash", "n_shingles"), "node")
    groups = stored(groups.select(F.xxhash64("component").alias("group"), F.col("node").alias("key"), "text_hash", "n_shingles"), "candidates")

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = split_words(batch.column("text"))
            parts, ends = shingles(word_hashes(words), offsets)
            sets = [np.unique(parts[a:b]).view(np.int64) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("text_hash"), pa.array(sets, pa.list_(pa.int64()))], ["text_hash", "shingles"])

    wanted = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(groups.select("text_hash"), "text_hash", "left_semi")
    sets = wanted.dropDuplicates(["text_hash"]).mapInArrow(shingle_sets, "text_hash long, shingles array<long>")
    sizes = groups.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n"))
    members = in_blocks(groups.join(sizes, "group").join(sets, "text_hash"), "group", F.col("n"))
    compared = stored(in_groups(members.select("group", "low", "high", "block", "key", "shingles"), ["group", "low", "high"],
                                lambda group: links(group, similarity), "key binary, links long, root binary"), "links")

    joined = connected_components(compared.select("key", "root"))
    counted = compared.groupBy("key").agg(F.sum("links").alias("links"))
    copies = rows.where(F.col("key").isNotNull()).groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")).alias("first"))
    classes = copies.join(joined.withColumnRenamed("node", "key"), "key", "left").join(counted, "key", "left")
    classes = stored(classes.select("key", F.coalesce("component", "key").alias("component"), "first", F.coalesce("links", F.lit(0)).alias("links")), "classes")
    least = classes.groupBy("component").agg(F.min("first").alias("least"))
    classes = classes.join(least, "component").select("key", "least", "links")
    return rows.select("doc_id", "row", "key").join(classes, "key", "left").select(
        "doc_id", "row", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("least.row", "row").alias("kept_row"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the least id, with all its columns. Rows without an id come last."""
    classes = near_duplicates(docs)
    return without(docs, classes.where("row != kept_row")).withColumn("_row", row_hash()).dropDuplicates(["_row"]).drop("_row")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the near duplicates among all documents of the folder's ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("row", "kept_row")
