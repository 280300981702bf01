"""Listing pages extracted into product rows as they are stored.

Each micro-batch keeps the pages not seen in earlier batches, extracts their
tiles and stores them under the batch id (rewritten whole on a replay).  Name
numbering spans all pages of a snapshot date, so the products of every date a
batch touched are rebuilt from all tiles of that date and replace that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import extract
from stockroom.sources.store import Warehouse
from stockroom.streaming.sources import run_available

TILES = "listing_tiles"
PRODUCTS = "streamed_products"
PRODUCT_DDL = (
    "page_id bigint, tile_no int, product_id string, name string, category string, link string, "
    "image_link string, product_ts timestamp_ntz, snapshot_date date"
)


def stream_listing_extraction(
    spark: SparkSession, pages: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataFrame:
    """Extract product rows from arriving listing pages; return the current product table."""
    tiles_path = warehouse.path(TILES)
    products_path = warehouse.path(PRODUCTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["page_id"])
        if warehouse.exists(TILES):
            seen = spark.read.parquet(tiles_path).filter(F.col("batch_id") < batch_id).select("page_id")
            fresh = fresh.join(seen.distinct(), "page_id", "left_anti")
        tiles = extract.listing_tiles(fresh)
        # A page without tiles is still recorded as seen, with a null tile.
        page_marks = fresh.select("page_id").join(tiles.select("page_id").distinct(), "page_id", "left_anti")
        stored = tiles.unionByName(page_marks, allowMissingColumns=True)
        stored.write.mode("overwrite").parquet(f"{tiles_path}/batch_id={batch_id}")
        dates = [r["snapshot_date"] for r in tiles.select("snapshot_date").distinct().collect()]
        if not dates:
            return
        all_tiles = (
            spark.read.parquet(tiles_path)
            .filter(F.col("tile_no").isNotNull() & F.col("snapshot_date").isin(dates))
            .drop("batch_id")
            .dropDuplicates(["page_id", "tile_no"])
        )
        products = extract.number_repeated_names(all_tiles).select(
            "page_id", "tile_no",
            extract.run_scoped_id(F.col("snapshot_date"), F.col("page_id"), F.col("tile_no")).alias("product_id"),
            "name", "category", "link", "image_link", "product_ts", "snapshot_date",
        )
        (
            products.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(products_path)
        )

    run_available(pages, apply, checkpoint)
    if not warehouse.exists(PRODUCTS):  # no page with tiles yet
        return spark.createDataFrame([], PRODUCT_DDL)
    return warehouse.read(PRODUCTS, PRODUCT_DDL)
