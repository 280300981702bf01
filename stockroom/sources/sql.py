"""Ad hoc SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_tables(spark: SparkSession, tables: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run ``sql``.

    ``args`` are bound as named parameters (``:name`` in the text), so values
    never need to be pasted into the statement.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})
