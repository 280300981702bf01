"""Readers for the staged daily batches and the stored raw pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockroom import schemas


def staged_path(root: str, name: str) -> str:
    """Location of one staged table under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one staged table with its declared schema.

    Passing the schema skips inference and keeps the column types fixed even when
    a batch is missing a column.
    """
    return spark.read.schema(schemas.struct_of(schemas.STAGED[name])).parquet(staged_path(root, name))


class StagedTables:
    """The staged inputs of one collection area, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.STAGED:
            return read_staged(self.spark, self.root, name)
        raise AttributeError(name)
