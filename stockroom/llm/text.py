"""Helpers shared by the text operators: bounded Arrow slices, words, samples and folds."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to a word.
SPACE = r"\x20\x09-\x0D"


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into row ranges whose ``column`` holds about ``max_bytes``, one long text alone at most.

    This bounds the memory of a task: it never works on more than a slice at a time.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in order, and the offsets of each text's words (one more than texts). Null text: no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return flat.filter(real), before[offsets - offsets[0]]


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, and the distinct words those numbers stand for."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over the range of each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offsets of each text in them. Null text: no bytes."""
    texts = pc.fill_null(texts, "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    buffers = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    first = int(np.frombuffer(buffers[1], wide, 1, texts.offset * np.dtype(wide).itemsize)[0]) if len(texts) else 0
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = np.frombuffer(buffers[2], np.uint8, int(offsets[-1]), first) if offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets


def fold(identity: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id written as text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(identity).cast("string")) % folds, F.lit(0))


def row_hash() -> Column:
    """Tells documents apart also where ids are missing or repeated; rows equal in id and text are the same document."""
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Documents whose ``row_hash`` is not in the column ``row`` of ``rows``."""
    gone = stored(rows.select(F.col("row").alias("_row")).distinct(), "removed-rows")
    return docs.join(gone, row_hash() == F.col("_row"), "left_anti")


def bounded_sample(rows: DataFrame, group: str, identity: str, per_group: int, max_chars: int | None = 50_000) -> DataFrame:
    """About ``per_group`` rows for each value of ``group``, chosen by a hash of the id: the same rows on every run.

    Texts over ``max_chars``, if given, are left out, so that rows and characters of a fitted sample are both bounded.
    ``group`` must have few values, such as languages or labels.
    """
    if max_chars is not None:
        rows = rows.where(F.length("text") <= max_chars)
    counts = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(group).eqNullSafe(F.lit(value)), F.lit(min(1.0, per_group / count))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(identity), F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder address under the session's checkpoint folder, which all executors share.

    The SQL warehouse folder is used where no checkpoint folder is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back: later steps start from there, also after executors are lost."""
    path = shared_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
