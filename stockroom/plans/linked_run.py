"""Collect whole runs from stored pages and carry them through to sales.

Names repeat within a run, so pages are linked by what was recorded while collecting:
the listing tile that each product page was opened from, and the option page that each
cart probe belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators import extract
from stockroom.operators import sales as sl
from stockroom.operators.history import joined_by_short_ids
from stockroom.operators.series import history_series_previous
from stockroom.sources.store import Warehouse

LINKED = (
    "option_page_id bigint, tile_page_id bigint, tile_no int, variant_id string, name string, category string, link string, image_link string, "
    "product_ts timestamp_ntz, size string, height decimal(10,2), width decimal(10,2), price decimal(10,2), status string, variant_ts timestamp_ntz, "
    "size_label string, price_text string, stock_count int, snapshot_date date"
)


def linked_options(pages: dict[str, DataFrame], product_tiles: DataFrame, probe_options: DataFrame) -> DataFrame:
    """One row per option page, the tile its product was opened from, and the stock count probed for it, if any."""
    tiles = extract.listing_tiles(pages["listing_pages"]).withColumnRenamed("page_id", "tile_page_id")
    options = extract.collect_variants(pages["variant_pages"]).drop("name", "snapshot_date", "variant_id").withColumnRenamed("page_id", "option_page_id")
    opened = product_tiles.select("product_id", F.col("page_id").alias("tile_page_id"), "link").distinct()
    counts = extract.collect_stock_counts(pages["cart_pages"]).select("variant_id", "stock_count")
    probed = probe_options.select("variant_id", F.col("page_id").alias("option_page_id")).distinct().join(counts, "variant_id")
    return options.join(opened, "product_id").join(tiles, ["tile_page_id", "link"]).join(probed, "option_page_id", "left").select(
        *schemas.column_names(LINKED))


def bronze_run(linked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bronze products, variants and counts of the runs; ids follow the order of pages and tiles within a run."""
    digits = lambda c: F.lpad(F.col(c).cast("string"), 19, "0")
    tile_id = F.concat_ws("-", digits("tile_page_id"), digits("tile_no"))
    option_id = F.concat_ws("-", digits("option_page_id"), digits("tile_no"), digits("tile_page_id"), F.coalesce("variant_id", F.lit("")))
    rows = linked.withColumns({"_id": option_id, "product_id": tile_id})
    products = rows.withColumn("position", F.col("tile_no")).select(*schemas.column_names(schemas.BRONZE_PRODUCT)).distinct()
    measures = {c: F.col(c).cast("decimal(10,0)") for c in ("height", "width", "price")}
    variants = rows.withColumns(measures | {"variant_id": F.col("_id")}).select(*schemas.column_names(schemas.BRONZE_VARIANT))
    stock = rows.where("variant_id is not null").select(F.col("_id").alias("stock_id"), F.col("_id").alias("variant_id"), "stock_count", "snapshot_date")
    return products, variants, stock


def collect_linked_run(
    pages: dict[str, DataFrame], links: dict[str, DataFrame], bronze: dict[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Collect the runs in ``pages``, add them to ``bronze``, rebuild history and sales, and return the runs with their sales.

    ``links`` holds ``product_tiles`` and ``probe_options``, ``bronze`` rows divided by date (see ``rows_to_store``). A collected date replaces the snapshot that bronze has of it.
    Option pages without a tile and counts without an option page belong to no product and are left out.
    """
    linked = warehouse.replace("linked_run", linked_options(pages, links["product_tiles"], links["probe_options"]), LINKED)
    tables = []
    for (name, earlier), run, order in zip(bronze.items(), bronze_run(linked), (["name", "product_id"], ["name", "variant_id"], ["variant_id", "stock_id"]), strict=True):
        warehouse.replace_snapshots(name, earlier, order, divided=True)
        tables.append(warehouse.append_snapshots(name, run, order))
    dates = [r.snapshot_date for r in linked.select("snapshot_date").distinct().collect()]  # one per run
    collected = F.col("snapshot_date").isin(dates)
    # counts of a replaced date may outlive its variants, but they join nothing
    history = warehouse.replace("history", joined_by_short_ids(*tables, counts_first=True))
    warehouse.replace("sales", sl.inferred_sales(history))

    count = lambda c: F.coalesce(c, F.lit(0))
    series = history_series_previous(history.select(*sl.SERIES_COLUMNS), ["stock_count"]).where(collected)
    sold = series.select(F.col("variant_id").alias("_id"), F.greatest(count("prev_stock_count") - count("stock_count"), F.lit(0)).cast("int").alias("units_sold"))
    parts = F.split("_id", "-", 4)
    sold = sold.select(parts[0].cast("bigint").alias("option_page_id"), parts[1].cast("int").alias("tile_no"), parts[2].cast("bigint").alias("tile_page_id"),
                       F.nullif(parts[3], F.lit("")).alias("_variant"), "units_sold")
    rows = linked.join(sold, ["option_page_id", "tile_no", "tile_page_id"]).where(F.col("variant_id").eqNullSafe(F.col("_variant")))
    price = F.col("price").cast("decimal(10,0)")
    revenue = F.when(F.col("units_sold") == 0, 0).otherwise(F.col("units_sold") * price).cast("decimal(21,0)")
    return rows.select("option_page_id", "tile_no", "variant_id", "name", "category", "link", "size", price.alias("price"), "status", "stock_count",
                       "units_sold", revenue.alias("revenue"), "snapshot_date")
