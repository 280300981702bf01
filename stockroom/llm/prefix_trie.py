"""The tree of all beginnings that conversations share.

A node stands for a sequence of first turns; the conversations that start with it are
its members. One ROLLUP over columns with the ids of the first, second and further
turns finds all nodes together, and ``grouping_id`` tells their depth. A conversation
longer than these columns continues in further rows of the same form, keyed by the
node where the row before it ends.

A node is known by its key, a sum of one hash for each turn and place. So keys of long
conversations are running sums, which many tasks find together, and a node's key less
its last turn's hash is its parent's key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.text import stored

#: Turns in one row of the rollup.
COLUMNS = 8
#: Rows of one conversation that a running sum takes together.
CELL_ROWS = 10_000
KEY = "decimal(38,0)"
NO_END = hashlib.sha256(b"").hexdigest()


def running(rows: DataFrame, cell: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``<value>_before``, the sum over the conversation's earlier rows, for each value.

    Cells follow one another as rows do; only one row for each cell is brought together for a conversation.
    """
    totals = rows.groupBy("conv_id", cell).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy("conv_id").orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sum_over = lambda v, over: F.coalesce(F.sum(v).over(over), F.lit(0))
    carried = totals.select("conv_id", cell, *[sum_over(v, earlier).alias(f"_{v}") for v in values])
    summed = rows.join(carried, ["conv_id", cell])
    return summed.select("*", *[(F.col(f"_{v}") + sum_over(v, within)).alias(f"{v}_before") for v in values]).drop(*[f"_{v}" for v in values])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Per turn: ``conv_id``, its ``place`` from 1, and ``turn``, the digest of its role and text with the text's bytes.

    Turns go by number, null first; those of equal number by role, then digest. Null roles and texts count as empty.
    Repeated rows are turns of their own. Rows without a conversation are left out.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").alias("number"), role.alias("role"), F.struct(digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")).alias("turn"))
    order = ["number", "role", "turn"]
    # long conversations are spread over several runs of turns, whose order is known
    runs = stored(rows.repartitionByRange("conv_id", *order).select("*", F.spark_partition_id().alias("run"), F.lit(1).alias("one")), "turn-runs")
    return running(runs, "run", order, ["one"]).select("conv_id", (F.col("one_before") + 1).alias("place"), "turn")


def hash_at(turn: Column, place: Column) -> Column:
    """A number of 94 bits for a turn at its place; 0 without a turn."""
    digest = turn["digest"]
    high, low = F.xxhash64(digest, place), F.pmod(F.xxhash64(place, digest), F.lit(1 << 30))
    return F.when(digest.isNull(), 0).otherwise(high.cast(KEY) * (1 << 30) + low).cast(KEY)


def total(values: list[Column], kind: str) -> Column:
    out = F.lit(0).cast(kind)
    for value in values:
        out = (out + value).cast(kind)
    return out


def turn_rows(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Conversations as rows of ``COLUMNS`` turns, with key and bytes of all that comes before; at least one row each."""
    row, slot = F.floor((F.col("place") - 1) / COLUMNS), (F.col("place") - 1) % COLUMNS
    pivoted = turns.groupBy("conv_id", row.alias("row")).agg(
        *[F.max(F.when(slot == i, F.col("turn"))).alias(f"t{i}") for i in range(COLUMNS)])
    places = [F.col("row") * COLUMNS + i + 1 for i in range(COLUMNS)]
    sums = pivoted.withColumns({
        "key": total([hash_at(F.col(f"t{i}"), p) for i, p in enumerate(places)], KEY),
        "bytes": total([F.coalesce(F.col(f"t{i}.bytes"), F.lit(0)) for i in range(COLUMNS)], "long"),
        "cell": F.floor(F.col("row") / CELL_ROWS)})
    placed = running(sums, "cell", ["row"], ["key", "bytes"])
    known = placed.select("conv_id", "row", *[f"t{i}" for i in range(COLUMNS)],
                          F.col("key_before").cast(KEY).alias("key_before"), "bytes_before")
    empty = ids.where("conv_id is not null").distinct().join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
    none = empty.select("conv_id", F.lit(0).cast("long").alias("row"),
                        F.lit(0).cast(KEY).alias("key_before"), F.lit(0).cast("long").alias("bytes_before"))
    return stored(known.unionByName(none, allowMissingColumns=True), "turn-rows")


def all_prefixes(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregates over the members of every node, with its ``depth``, ``key``, ``parent_key`` and ``bytes_above`` its last turn."""
    names = [f"t{i}" for i in range(COLUMNS)]
    start = F.struct("row", "key_before", "bytes_before").alias("start")
    level = COLUMNS - F.bit_count(F.grouping_id())
    grouped = rows.select(start, *[c for c in rows.columns if c not in ("row", "key_before", "bytes_before")]).rollup("start", *names).agg(
        level.alias("level"), *aggregates)
    # the last column in use must hold a turn; where a further row begins, its node is known from the row before
    last = F.get(F.array(*names), F.col("level") - 1)
    nodes = grouped.where(F.col("start").isNotNull() & F.when(F.col("level") > 0, last.isNotNull()).otherwise(F.col("start.row") == 0))
    hashes = [hash_at(F.col(n), F.col("start.row") * COLUMNS + i + 1) for i, n in enumerate(names)]
    above = [F.when(F.col("level") > i + 1, h).otherwise(0) for i, h in enumerate(hashes)]
    parent = (F.col("start.key_before") + total(above, KEY)).cast(KEY)
    own = total([F.when(F.col("level") == i + 1, h).otherwise(0) for i, h in enumerate(hashes)], KEY)
    before = [F.when(F.col("level") > i + 1, F.col(f"{n}.bytes")).otherwise(0) for i, n in enumerate(names)]
    return nodes.select(
        (F.col("start.row") * COLUMNS + F.col("level")).alias("depth"), (parent + own).cast(KEY).alias("key"), parent.alias("parent_key"),
        (F.col("start.bytes_before") + total(before, "long")).alias("bytes_above"), *[c for c in grouped.columns if c not in ("start", "level", *names)])


def end_digests(ends: DataFrame) -> DataFrame:
    """Per ``key`` the SHA-256 digest of its conversations' ids, ascending and joined by commas.

    Ids are joined in runs first, so that the task that digests a key reads few rows, one after another.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            edges = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
            runs = [(keys[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_pydict(dict(zip(("key", "first", "ids"), map(list, zip(*runs, strict=True)), strict=True))
                                             if runs else {"key": [], "first": [], "ids": []}, schema=joined)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if now == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = now, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"key": [k for k, _ in done], "ends_sha256": [d for _, d in done]}, schema=digested)
        if key is not None:
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]}, schema=digested)

    number = pa.decimal128(38, 0)
    joined = pa.schema([("key", number), ("first", pa.int64()), ("ids", pa.string())])
    digested = pa.schema([("key", number), ("ends_sha256", pa.string())])
    runs = ends.select("key", F.col("conv_id").cast("long")).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        join, f"key {KEY}, first long, ids string")
    return runs.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, f"key {KEY}, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each node of the tree over ``turns``, which come from ``numbered_turns``.

    ``ids`` names all conversations, also those without a turn. A node is told by its ``depth`` and ``conv_id``, its
    smallest member. ``n_convs`` counts its members, ``n_children`` its children, and ``n_leaves`` the nodes without
    children from it on down. ``saved_tokens`` are the bytes that its subtree spares if shared turns are kept once.
    ``ends_sha256`` digests the ids of members that end here. Without conversations there is no node.

    What a conversation shares with smaller ones ends at the first node where it is the smallest member. With its bytes
    up to there, ``shared``, a subtree's savings are a sum over the members of its top.
    """
    rows = turn_rows(turns, ids)
    nodes = stored(all_prefixes(rows, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "key", "left").fillna(0, ["n_children"]), "nodes-with-children")

    smallest = nodes.groupBy("conv_id").agg(F.min("bytes_above").alias("shared"), F.max(F.col("n_children") == 0).alias("leaf"))
    whole = turns.groupBy("conv_id").agg(F.sum("turn.bytes").alias("all_bytes"))
    own = whole.join(smallest, "conv_id", "full").select(
        "conv_id", F.coalesce("shared", "all_bytes").alias("shared"), F.coalesce("leaf", F.lit(False)).cast("long").alias("leaf"))
    below = all_prefixes(rows.join(own, "conv_id", "left").fillna(0, ["shared", "leaf"]), F.sum("shared").alias("shared"), F.sum("leaf").alias("n_leaves"),
                         F.min(F.struct("conv_id", "shared")).alias("first")).select("key", "shared", "n_leaves", F.col("first.shared").alias("first_shared"))

    keys = turns.groupBy("conv_id").agg(F.sum(hash_at(F.col("turn"), F.col("place"))).cast(KEY).alias("key"))
    ends = end_digests(ids.where("conv_id is not null").distinct().join(keys, "conv_id", "left").fillna(0, ["key"]))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("bytes_above")
    return (nodes.join(below, "key").join(ends, "key", "left").withColumn("parent_key", F.when(F.col("depth") > 0, F.col("parent_key"))).join(parents, "parent_key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NO_END)).alias("ends_sha256")))
