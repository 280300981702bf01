"""The warehouse: bronze, silver and gold tables stored as Parquet folders.

Derived tables are replaced in full on every refresh (an empty result still
replaces the old rows).  Each copy gets a folder of its own and counts from the
moment it is complete, so a failed write leaves the last complete copy in use,
and results that still read an earlier copy stay readable.  Earlier copies remain
until you clear them.  Bronze tables are partitioned by ``snapshot_date`` and
written with dynamic partition overwrite, so loading a date again replaces that
date and leaves every other date untouched.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions import ids

# Session setting naming the warehouse folder; it should be a shared folder on a cluster.
WAREHOUSE_CONF = "spark.stockroom.warehouse"

# Ids written as hexadecimal digits take half the space with this codec, but their full length with the default one.
FILE_OPTIONS = {"compression": "zstd"}

# Column that tells rows from the markers of replaced dates.
ROW_FLAG = "is_row boolean"

# Folders of the copies of a replaced table, numbered in the order they were written.
COPY = re.compile(r"copy-([0-9]+)-[0-9a-f]+")


def warehouse_root(spark: SparkSession) -> str:
    """The warehouse folder: the session's ``spark.stockroom.warehouse`` if set,
    else a ``stockroom`` folder inside Spark's own SQL warehouse directory."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "stockroom")


def area_name(input_root: str) -> str:
    """A stable folder name for the warehouse built from one input folder or storage address."""
    absolute = input_root.rstrip("/")
    if ":/" not in absolute:
        absolute = os.path.abspath(absolute)
    digest = hashlib.sha1(absolute.encode()).hexdigest()[:10]
    return f"{os.path.basename(absolute)}-{digest}"


class Warehouse:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def for_input(cls, spark: SparkSession, input_root: str) -> "Warehouse":
        """The warehouse that holds the tables derived from one staged input folder."""
        return cls(spark, os.path.join(warehouse_root(spark), area_name(input_root)))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _copies(self, name: str, complete: bool) -> list[tuple[int, str]]:
        """Number and folder of each copy of a replaced table; complete ones hold the marker Spark leaves on success."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        pattern = path(f"{self.path(name)}/copy-*" + "/_SUCCESS" * complete)
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = [(f.getPath().getParent() if complete else f.getPath()).getName() for f in found]
        return sorted((int(m[1]), m[0]) for m in map(COPY.fullmatch, folders) if m)

    def _current_copy(self, name: str) -> str | None:
        copies = self._copies(name, complete=True)
        return copies[-1][1] if copies else None

    def _stored_path(self, name: str) -> str:
        copy = self._current_copy(name)
        return os.path.join(self.path(name), copy) if copy else self.path(name)

    def read(self, name: str, ddl: str | None = None) -> DataFrame:
        """Scan a stored table with its schema, so that an empty table reads back too."""
        ddl = ddl or schemas.TABLES[name]
        reader, path = self.spark.read.schema(schemas.struct_of(ddl)), self._stored_path(name)
        if name in schemas.PARTITIONED_BY_DATE or name in schemas.DERIVED_BY_DATE:
            reader = reader.option("basePath", path)
        return reader.parquet(path).select(*schemas.column_names(ddl))

    def replace(self, name: str, df: DataFrame, ddl: str | None = None) -> DataFrame:
        """Replace a derived table by ``df``, even when it has no rows; return the stored table.

        The rows go to a new folder, so ``df`` may read the table itself, and the
        table stays as it was if the write fails.
        Tables listed in ``schemas.DERIVED_BY_DATE`` are stored partitioned by
        date (all partitions replaced). Rows are gathered by date, a large date in
        several files. Dividing them into ranges would compute ``df`` twice, as
        Spark samples it first, and here that is a join of all history.
        """
        ddl = ddl or schemas.TABLES.get(name)
        number = max((n for n, _ in self._copies(name, complete=False)), default=0) + 1
        path = os.path.join(self.path(name), f"copy-{number:06d}-{uuid.uuid4().hex[:8]}")
        if ddl is not None:
            df = df.select(*[df[c].cast(f.dataType) for c, f in zip(schemas.column_names(ddl), schemas.struct_of(ddl).fields)])
        if name in schemas.DERIVED_BY_DATE:
            keys = ["snapshot_date", *schemas.DERIVED_BY_DATE[name]]
            (
                _gathered(df, keys)
                .write.mode("overwrite").options(**FILE_OPTIONS)
                .option("partitionOverwriteMode", "static")
                .partitionBy("snapshot_date")
                .parquet(path)
            )
        else:
            df.write.mode("overwrite").options(**FILE_OPTIONS).parquet(path)
        return self.read(name, ddl or _ddl_of(df))

    def replace_snapshots(self, name: str, df: DataFrame, sort_by: list[str] | None = None, divided: bool = False) -> DataFrame:
        """Write ``df`` as the whole of a date-partitioned table: dates that it doesn't hold are gone afterwards."""
        return self.append_snapshots(name, df, sort_by, keep_other_dates=False, divided=divided)

    def append_snapshots(
        self, name: str, df: DataFrame, sort_by: list[str] | None = None, read_back: bool = True, keep_other_dates: bool = True,
        divided: bool = False,
    ) -> DataFrame | None:
        """Write ``df`` into a date-partitioned table, replacing only the dates it holds.

        Rows are range-partitioned by date, then ``sort_by`` (a boundary may fall
        inside one name, since the sort keys end with a unique column), so each
        task writes the files of one or a few dates and a large date spreads over
        many tasks.  Sorting within tasks clusters files by name for row-group
        skipping and keeps one open file per task.  Rows that are ``divided`` by date
        already, or read from files written that way, are sorted but not moved again.
        """
        ddl = schemas.TABLES[name]
        keys = ["snapshot_date", *(sort_by or [])]
        rows = df.select(*schemas.column_names(ddl))
        out = rows.sortWithinPartitions(*keys) if divided else _ranged(rows, keys)
        (
            out.write.mode("overwrite").options(**FILE_OPTIONS)
            .option("partitionOverwriteMode", "dynamic" if keep_other_dates else "static")
            .partitionBy("snapshot_date")
            .parquet(self.path(name))
        )
        return self.read(name) if read_back else None

    def replace_dates(self, name: str, df: DataFrame, dates: list[dt.date], ddl: str) -> None:
        """Replace the given dates of a table by the rows of ``df``, which lie on these dates and don't come from the table itself.

        Each date also gets a marker row, so that a date left without rows is replaced too.
        Rows are gathered by date, a large date in several files.
        Read such tables with ``read_dates``.
        """
        markers = self.spark.createDataFrame([(d, False) for d in dates], f"snapshot_date date, {ROW_FLAG}")
        rows = df.select(*schemas.column_names(ddl), F.lit(True).alias("is_row"))
        (
            rows.unionByName(markers, allowMissingColumns=True)
            .hint("rebalance", "snapshot_date")
            .write.mode("overwrite").options(**FILE_OPTIONS)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(self.path(name))
        )

    def read_dates(self, name: str, ddl: str) -> DataFrame:
        """Scan a table written by ``replace_dates``."""
        reader = self.spark.read.schema(schemas.struct_of(f"{ddl}, {ROW_FLAG}"))
        return reader.parquet(self.path(name)).filter("is_row").select(*schemas.column_names(ddl))

    def exists(self, name: str) -> bool:
        """Whether a table has been written (its folder holds a readable dataset)."""
        try:
            self.spark.read.parquet(self._stored_path(name)).schema
            return True
        except AnalysisException:
            return False


def _ranged(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows divided into ranges of ``keys`` and sorted by them within each; ids are moved in their short form."""
    return ids.unpack_ids(ids.pack_ids(df, ids.ALL).repartitionByRange(*keys)).sortWithinPartitions(*keys)


def _gathered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows gathered by the first of ``keys`` in parts of even size and sorted by all within each; ids are moved in their short form."""
    return ids.unpack_ids(ids.pack_ids(df, ids.ALL).hint("rebalance", keys[0])).sortWithinPartitions(*keys)


def _ddl_of(df: DataFrame) -> str:
    return df.schema.toDDL()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate results, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` so that it is visible to every
    executor; it is never a machine-local temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate results")
    return os.path.join(base, f"stockroom-{purpose}-{uuid.uuid4().hex[:12]}")
