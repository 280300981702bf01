"""Prepare a corpus for training: from raw documents to token records.

Low-quality documents go first, then all but one of each group of near duplicates,
then documents that hold benchmark questions. The rest is mixed to the sources'
target weights and written as token records. Each stage is written as Parquet to
the shared checkpoint folder and read back, so a lost executor never reaches further
back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.llm.decontamination import clean_documents
from stockroom.llm.mixing import mix
from stockroom.llm.quality import good_documents
from stockroom.llm.records import encode_documents
from stockroom.llm.similarity import distinct_documents
from stockroom.llm.text import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return distinct_documents(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a question of the folder's ``benchmark`` table."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mix(docs)


def token_records(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token records; returns one row per record, as read back from the files."""
    return encode_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
    ("token_records", token_records),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
