"""Training sequences of token ids without padding, none of which crosses documents.

Each document is cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then one for each binary digit of what remains. A piece is a
sequence of its own. Sequences of equal length share a bucket, so a training job
fills every batch from one bucket and pads nothing.

The buckets are folders of Parquet files, one for each length. Cutting needs no
shuffle: every task encodes its documents and writes its pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.records import SLICE_BYTES, word_encoder
from stockroom.llm.text import shared_folder, slices


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that add up to ``tokens``, in falling order and none over ``longest``, itself a power of two."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << digit for digit in reversed(range(rest.bit_length())) if rest >> digit & 1]


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int) -> DataFrame:
    """One row for each piece of every text: ``start``, ``length``, ``doc_tokens``, ``ids`` and ``ids_crc32`` over 32-bit ids.

    Null texts count as empty and hold ``end_id`` alone. Repeated rows are cut alike, each for itself; rows without an
    id keep none. Further columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, ends = encoder.encode(batch.column("text"), end_id)
            tokens = np.diff(ends)
            cuts = [piece_lengths(int(n), longest) for n in tokens]
            of = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
            length = np.array([n for c in cuts for n in c], np.int32)
            edges = np.concatenate([[0], np.cumsum(length)])
            wide = ids.astype("<u4")
            crc = [zlib.crc32(wide[a:b].data) for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(of)), "start": edges[:-1] - ends[of], "length": length,
                "doc_tokens": tokens[of], "ids_crc32": pa.array(crc, pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(wide.view("<i4")))})
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks, also of other jobs

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length int, doc_tokens long, ids_crc32 long, ids array<int>")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Write the sequences of all texts to a new shared folder, a bucket for each length, and read them back.

    ``sequence_id`` tells sequences apart. An empty table gives no sequence.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences = cut_documents(docs, path, end_id, longest).withColumn("sequence_id", F.monotonically_increasing_id())
    folder = shared_folder(docs.sparkSession, "sequences")
    sequences.write.partitionBy("length").parquet(folder)
    return docs.sparkSession.read.schema(sequences.schema).parquet(folder)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the folder's ``documents`` lies: each is one sequence, so it starts at its beginning."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return packed.select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))
