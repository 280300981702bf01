"""The inventory history: every snapshot's products, variants and stock counts.

Surrogate ids last one run, so every join also matches ``snapshot_date``.  With
bronze stored partitioned by date, a filter on ``snapshot_date`` reaches all
three scans (Catalyst copies it across the equi-join) and prunes partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.ids import pack_ids, unpack_ids
from stockroom.operators.bronze import BRONZE_CTES

# What the history takes from each bronze table.
PRODUCT_COLUMNS = ("product_id", "name", "category", "link", "image_link", "product_ts", "snapshot_date")
VARIANT_COLUMNS = ("variant_id", "product_id", "size", "height", "width", "price", "status", "variant_ts", "snapshot_date")
STOCK_COLUMNS = ("variant_id", "stock_count", "snapshot_date")
HISTORY_KEYS = ("snapshot_date", "product_id", "variant_id")


def inventory_history(product: DataFrame, variant: DataFrame, stock: DataFrame, counts_first: bool = False) -> DataFrame:
    """Product left join variant left join stock, within each snapshot date.

    A product without variants keeps one row with null variant columns; a variant
    without a stock row has a null count; children without a parent drop out.
    Columns that the inputs lack are left out.  ``counts_first`` joins the counts to
    the variants first, so that the products' wide rows are moved once; a date filter
    put on the result then doesn't reach the scan of the counts.
    """
    p = product.select(*[c for c in PRODUCT_COLUMNS if c in product.columns])
    v = variant.select(*[c for c in VARIANT_COLUMNS if c in variant.columns])
    s = stock.select(*[c for c in STOCK_COLUMNS if c in stock.columns])
    if counts_first:
        joined = p.join(v.join(s, ["snapshot_date", "variant_id"], "left"), ["snapshot_date", "product_id"], "left")
    else:
        joined = p.join(v, ["snapshot_date", "product_id"], "left").join(s, ["snapshot_date", "variant_id"], "left")
    return joined.select(*[c for c in schemas.column_names(schemas.HISTORY) if c in joined.columns])


def joined_by_short_ids(product: DataFrame, variant: DataFrame, stock: DataFrame, counts_first: bool = False) -> DataFrame:
    """The same as ``inventory_history``, with ids moved in their short form: for tables that have to be moved anyway."""
    return unpack_ids(inventory_history(pack_ids(product), pack_ids(variant), pack_ids(stock), counts_first))


def latest_date(df: DataFrame) -> dt.date | None:
    """The greatest ``snapshot_date`` of a table: a one-row aggregate brought to the driver.

    Returning a literal (rather than a subquery) lets the date prune partitions and
    push down to the scans of every query that filters on it.
    """
    row = df.agg(F.max("snapshot_date").alias("d")).first()
    return row["d"] if row else None


def snapshot_on(history: DataFrame, day: dt.date | str | None) -> DataFrame:
    """All rows captured on one date; no rows for a day without snapshot."""
    if day is None:
        return history.limit(0)
    return history.filter(F.col("snapshot_date") == F.lit(day).cast("date"))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of the table's newest snapshot date (not the latest row per key)."""
    return snapshot_on(history, latest_date(history))


def snapshot_as_of(history: DataFrame, day: dt.date | str) -> DataFrame:
    """The newest snapshot on or before ``day``: the inventory as it stood then."""
    upto = history.filter(F.col("snapshot_date") <= F.lit(day).cast("date"))
    return snapshot_on(history, latest_date(upto))


def snapshot_preview(history: DataFrame, day: dt.date | str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of one date by name, size, product id and variant id.

    Strings order by code point (Spark's binary collation), nulls first.  The
    limit is the feature here: a fixed-size preview for people to read.
    """
    rows = snapshot_on(history, day)
    return rows.orderBy(
        F.col("name").asc_nulls_first(),
        F.col("size").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("variant_id").asc_nulls_first(),
    ).limit(n)


def catalog_periods(history: DataFrame) -> DataFrame:
    """The catalogue as periods over which a listing, with all its values, stayed the same.

    ``copies`` alike rows were listed in every snapshot from ``valid_from`` to ``valid_to``, so
    repeating each row ``copies`` times for each of those snapshots gives the catalogue back. A
    changed number of copies starts a new period; days without a snapshot do not.
    """
    values = [c for c in schemas.column_names(schemas.CATALOG_PERIODS) if c in history.columns]
    counted = history.groupBy(*values, "snapshot_date").agg(F.count(F.lit(1)).alias("copies"))
    dates = history.select(F.col("snapshot_date").alias("_date")).distinct()
    calendar = Window.orderBy("_date")  # one row per day
    dates = dates.select(
        "_date",
        F.row_number().over(calendar).alias("_no"),
        F.lead("_date").over(calendar).isNull().alias("_newest"),
    )
    placed = counted.join(dates, F.col("snapshot_date") == F.col("_date"))
    alike = Window.partitionBy(*values, "copies").orderBy("_no")
    runs = placed.withColumn("_run", F.col("_no") - F.row_number().over(alike))
    periods = runs.groupBy(*values, "copies", "_run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max("snapshot_date").alias("valid_to"),
        F.max("_newest").alias("is_current"),
    )
    return periods.select(*schemas.column_names(schemas.CATALOG_PERIODS))


def snapshot_changes(history: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Keys (name, size) inserted, deleted, updated or unchanged between two snapshots.

    Each side is first reduced to one row per key with its row count, so the
    join is one-to-one even for a name listed many times; a key with several rows
    on either side is reported as 'ambiguous' with null values.
    """

    def side(day, tag):
        rows = snapshot_on(history, day)
        return rows.groupBy("name", "size").agg(
            F.count(F.lit(1)).alias(f"n_{tag}"),
            F.first("price").alias(f"price_{tag}"),
            F.first("status").alias(f"status_{tag}"),
            F.first("stock_count").alias(f"stock_{tag}"),
        )

    a = side(start, "before")
    b = side(end, "after").withColumnsRenamed({"name": "_name_after", "size": "_size_after"})
    cond = a["name"].eqNullSafe(b["_name_after"]) & a["size"].eqNullSafe(b["_size_after"])
    in_start = F.col("n_before").isNotNull()
    j = a.join(b, cond, "full_outer").select(
        F.when(in_start, F.col("name")).otherwise(F.col("_name_after")).alias("name"),
        F.when(in_start, F.col("size")).otherwise(F.col("_size_after")).alias("size"),
        "n_before", "price_before", "status_before", "stock_before",
        "n_after", "price_after", "status_after", "stock_after",
    )
    ambiguous = (F.col("n_before") > 1) | (F.col("n_after") > 1)
    differs = (
        ~F.col("price_before").eqNullSafe(F.col("price_after"))
        | ~F.col("status_before").eqNullSafe(F.col("status_after"))
        | ~F.col("stock_before").eqNullSafe(F.col("stock_after"))
    )
    change = (
        F.when(F.col("n_before").isNull(), "inserted")
        .when(F.col("n_after").isNull(), "deleted")
        .when(ambiguous, "ambiguous")
        .when(differs, "updated")
        .otherwise("unchanged")
    )
    keep_values = ~F.coalesce(ambiguous, F.lit(False))
    out = j.withColumn("change_type", change)
    return out.select(
        "name",
        "size",
        "change_type",
        *[
            F.when(keep_values, F.col(c)).alias(c)
            for c in (
                "price_before",
                "price_after",
                "status_before",
                "status_after",
                "stock_before",
                "stock_after",
            )
        ],
    )


# DuckDB oracle: the bronze loads followed by the history join.
HISTORY_CTES = BRONZE_CTES + """, history AS (
  SELECT p.product_id, p.name, p.category, p.link, p.image_link, p.product_ts,
         v.variant_id, v.size, v.height, v.width, v.price, v.status, v.variant_ts,
         s.stock_count, p.snapshot_date
  FROM bronze_product p
  LEFT JOIN bronze_variant v ON v.snapshot_date = p.snapshot_date AND v.product_id = p.product_id
  LEFT JOIN bronze_stock s ON s.snapshot_date = v.snapshot_date AND s.variant_id = v.variant_id
)
"""

INVENTORY_HISTORY_SQL = HISTORY_CTES + "SELECT * FROM history"

LATEST_SNAPSHOT_SQL = HISTORY_CTES + (
    "SELECT * FROM history WHERE snapshot_date = (SELECT max(snapshot_date) FROM history)"
)
