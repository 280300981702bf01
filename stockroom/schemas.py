"""Schemas of the staged inputs and of every table the warehouse writes.

Stored tables are read back with these schemas, so an empty table (no files, or a
file without rows) still has its columns and types.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

STAGED = {
    "product_snap": "product_id string, name string, category string, link string, image_link string, "
    "product_ts timestamp_ntz, position int, snapshot_date date, loaded_at timestamp_ntz",
    "variant_snap": "variant_id string, product_id string, name string, size_label string, price_text string, "
    "status string, variant_ts timestamp_ntz, snapshot_date date, loaded_at timestamp_ntz",
    "stock_snap": "stock_id string, variant_id string, stock_count int, snapshot_date date, loaded_at timestamp_ntz",
    "listing_pages": "page_id bigint, captured_at string, html string",
    "variant_pages": "page_id bigint, product_id string, name string, captured_at string, html string",
    "cart_pages": "variant_id string, attempt int, probed_at timestamp_ntz, html string",
    "stock_readings": "variant_id string, read_at timestamp_ntz, stock_count int",
    "product_tiles": "product_id string, page_id bigint, link string",
    "probe_options": "variant_id string, page_id bigint",
}

BRONZE_PRODUCT = (
    "product_id string, name string, category string, link string, image_link string, "
    "product_ts timestamp_ntz, position int, snapshot_date date"
)
BRONZE_VARIANT = (
    "variant_id string, product_id string, name string, size string, height decimal(10,0), "
    "width decimal(10,0), price decimal(10,0), status string, variant_ts timestamp_ntz, "
    "size_label string, price_text string, snapshot_date date"
)
BRONZE_STOCK = "stock_id string, variant_id string, stock_count int, snapshot_date date"

HISTORY = (
    "product_id string, name string, category string, link string, image_link string, "
    "product_ts timestamp_ntz, variant_id string, size string, height decimal(10,0), "
    "width decimal(10,0), price decimal(10,0), status string, variant_ts timestamp_ntz, "
    "stock_count int, snapshot_date date"
)
SALES = (
    "name string, product_ts timestamp_ntz, size string, price decimal(10,0), category string, "
    "units_sold int, revenue decimal(21,0), snapshot_date date"
)
CHANGES = (
    "name string, size string, status_now string, category string, status_before string, "
    "link string, image_link string, price decimal(10,0), height decimal(10,0), width decimal(10,0)"
)


def rollup_schema(group: str, daily: bool) -> str:
    day = "day int, " if daily else ""
    return f"{group} string, {day}month int, year int, total_units bigint, total_revenue decimal(31,0)"


CATALOG_PERIODS = (
    "name string, category string, link string, image_link string, size string, height decimal(10,0), "
    "width decimal(10,0), price decimal(10,0), status string, copies bigint, valid_from date, valid_to date, "
    "is_current boolean"
)

TABLES = {
    "published": "published_at timestamp_ntz, " + HISTORY,
    "catalog_periods": CATALOG_PERIODS,
    "bronze_product": BRONZE_PRODUCT,
    "bronze_variant": BRONZE_VARIANT,
    "bronze_stock": BRONZE_STOCK,
    "history": HISTORY,
    "sales": SALES,
    "unavailable": HISTORY,
    "restocked": CHANGES,
    "sold_out": CHANGES,
    "new_arrivals": CHANGES,
    "revenue_by_category_month": rollup_schema("category", False),
    "revenue_by_category_day": rollup_schema("category", True),
    "revenue_by_size_month": rollup_schema("size", False),
    "revenue_by_size_day": rollup_schema("size", True),
}

# Bronze tables: stored partitioned by snapshot date, so a reload replaces one date only.
PARTITIONED_BY_DATE = {"bronze_product", "bronze_variant", "bronze_stock", "published"}
# Derived tables replaced in full but stored partitioned by snapshot date, so that
# reports on a few dates read only those dates.
DERIVED_BY_DATE = {"history": ["name", "size"], "unavailable": ["name", "size"]}


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return struct_of(ddl).fieldNames()
