"""The scheduled daily entry point: collect a run from stored pages, stage it, refresh.

The run's listing pages, option pages and cart probes become staged product,
variant and stock batches (with the run's load time), are written beside the
earlier staged batches, and the whole warehouse is refreshed from both.

Option pages carry the product id of the collection run, not the id that
extraction assigns, so a variant is linked to its collected product through
the snapshot date and the listed name where that name is unique in the run;
variants of repeated names keep their page's id and surface as orphans in the
load checks.  Cart probes name the run's variant ids, which the option pages
do not carry, so their counts are staged as they are.  A date on which no count
links to a variant enters the history but not the sales: missing counts would
read as sold-out stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.parsing import wall_clock
from stockroom.operators import extract
from stockroom.plans.warehouse import refresh_warehouse
from stockroom.sources.store import Warehouse


def staged_products(listing_pages: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Collected products in the staged product layout."""
    products = extract.collect_products(listing_pages)
    # A tile's position follows the tiles of all earlier pages; the window sees one row per page.
    pages = products.groupBy("snapshot_date", "page_id").agg(F.max("tile_no").alias("_tiles"))
    earlier = Window.partitionBy("snapshot_date").orderBy("page_id")
    pages = pages.withColumn("_before", F.sum("_tiles").over(earlier) - F.col("_tiles"))
    placed = products.join(pages, ["snapshot_date", "page_id"])
    position = (F.col("_before") + F.col("tile_no")).cast("int")
    return placed.select(
        "product_id", "name", "category", "link", "image_link", "product_ts",
        position.alias("position"), "snapshot_date", wall_clock(loaded_at).alias("loaded_at"),
    )


def staged_variants(variant_pages: DataFrame, products: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Collected variants in the staged layout, linked to collected products by unique name."""
    variants = extract.collect_variants(variant_pages)
    unique = (
        products.filter(F.col("name").isNotNull())
        .groupBy("snapshot_date", "name")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("product_id").alias("_collected_id"))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )
    linked = variants.join(unique, ["snapshot_date", "name"], "left")
    return linked.select(
        "variant_id",
        F.coalesce("_collected_id", "product_id").alias("product_id"),
        "name", "size_label", "price_text", "status", "variant_ts", "snapshot_date",
        wall_clock(loaded_at).alias("loaded_at"),
    )


def staged_stock(cart_pages: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Resolved cart probes in the staged stock layout."""
    counts = extract.collect_stock_counts(cart_pages)
    return counts.select(
        "stock_id", "variant_id", "stock_count", "snapshot_date",
        wall_clock(loaded_at).alias("loaded_at"),
    )


def dates_without_counts(variants: DataFrame, stock: DataFrame) -> list[dt.date]:
    """Dates of the run's variants on which no stock count links to a variant."""
    counted = stock.select("snapshot_date", "variant_id", F.lit(1).alias("_counted")).distinct()
    linked = variants.join(counted, ["snapshot_date", "variant_id"], "left").groupBy("snapshot_date").agg(F.count("_counted").alias("n"))
    return sorted(r["snapshot_date"] for r in linked.filter("n = 0").collect())


def daily_run(
    spark: SparkSession,
    pages: dict[str, DataFrame],
    earlier: dict[str, DataFrame],
    warehouse: Warehouse,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Collect, stage and refresh; returns the refresh summary (table and row count).

    Dates held back from the sales are named in it, as ``sales_held_back <date>``
    with the counts that link to no variant.

    ``pages`` maps 'listing_pages', 'variant_pages' and 'cart_pages' to the run's
    stored pages; ``earlier`` maps the staged table names to earlier batches.
    """
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    products = warehouse.replace(
        "run_product_snap", staged_products(pages["listing_pages"], loaded_at), schemas.STAGED["product_snap"]
    )
    variants = warehouse.replace(
        "run_variant_snap", staged_variants(pages["variant_pages"], products, loaded_at), schemas.STAGED["variant_snap"]
    )
    stock = warehouse.replace(
        "run_stock_snap", staged_stock(pages["cart_pages"], loaded_at), schemas.STAGED["stock_snap"]
    )
    run = {"product_snap": products, "variant_snap": variants, "stock_snap": stock}
    staged = {name: earlier[name].unionByName(run[name]) for name in run}
    held = dates_without_counts(variants, stock)
    summary = refresh_warehouse(spark, staged, warehouse, sales_without=tuple(held))
    counts = {r["snapshot_date"]: r["count"] for r in stock.groupBy("snapshot_date").count().collect()}
    rows = [(f"sales_held_back {day.isoformat()}", counts.get(day, 0)) for day in held]
    return summary.unionByName(spark.createDataFrame(rows, "table_name string, rows bigint"))
