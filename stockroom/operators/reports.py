"""Catalogue reports: search, filter options, product detail, images and series.

Most reports look at the newest snapshot.  Its date is found first (a one-row
aggregate) and used as a literal, so the scans of the history (or of the bronze
tables it is built from) read that date's partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.parsing import capitalize_first
from stockroom.operators.history import HISTORY_CTES, latest_snapshot

MAX_STOCK = 999


def catalog_search(
    history: DataFrame,
    min_price=0,
    max_price=None,
    min_stock: int = 0,
    max_stock: int = MAX_STOCK,
    category: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Newest-snapshot rows within inclusive price and stock ranges.

    A null stock count is treated and shown as 0; a null price never matches.
    ``max_price`` defaults to the greatest price of the snapshot (a one-row
    aggregate, broadcast back); ``category`` and ``status``, when given, must
    match exactly.
    """
    latest = latest_snapshot(history).withColumn("stock_count", F.coalesce("stock_count", F.lit(0)))
    if max_price is None:
        top = latest.agg(F.max("price").alias("_top"))
        latest = latest.crossJoin(F.broadcast(top))
        upper = F.col("_top")
    else:
        upper = F.lit(max_price)
    cond = (
        (F.col("price") >= F.lit(min_price))
        & (F.col("price") <= upper)
        & F.col("stock_count").between(min_stock, max_stock)
    )
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    if status is not None:
        cond = cond & (F.col("status") == F.lit(status))
    return latest.filter(cond).select(
        "product_id", "variant_id", "name", "size", "price", "stock_count", "status", "category", "height", "width"
    )


def search_choices(history: DataFrame) -> DataFrame:
    """Matches and price range of the catalogue search for every category and status, null standing for any.

    Rows without a category or status can't be picked by it and count under 'any' only.
    """
    choices = catalog_search(history).cube("category", "status").agg(
        F.count(F.lit(1)).alias("matches"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.grouping("category").alias("_any_category"), F.grouping("status").alias("_any_status"),
    )
    picked = lambda c: F.col(c).isNotNull() | (F.col(f"_any_{c}") == 1)
    return choices.filter(picked("category") & picked("status")).drop("_any_category", "_any_status")


def price_bounds(history: DataFrame) -> DataFrame:
    """Least and greatest price of the newest snapshot, rounded down to integers."""
    latest = latest_snapshot(history)
    return latest.agg(
        F.floor(F.min("price")).cast("bigint").alias("min_price"),
        F.floor(F.max("price")).cast("bigint").alias("max_price"),
    )


def _distinct_sorted(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column)


def category_options(history: DataFrame) -> DataFrame:
    """Distinct categories of the newest snapshot, by code point."""
    return _distinct_sorted(latest_snapshot(history), "category")


def status_options(history: DataFrame) -> DataFrame:
    """Distinct statuses of the newest snapshot, exact text, by code point."""
    return _distinct_sorted(latest_snapshot(history), "status")


def product_names(history: DataFrame, scope: str = "latest") -> DataFrame:
    """Distinct names of the newest snapshot ('latest') or of all history ('all')."""
    return _distinct_sorted(_scoped(history, scope), "name")


def _scoped(history: DataFrame, scope: str) -> DataFrame:
    if scope == "latest":
        return latest_snapshot(history)
    if scope == "all":
        return history
    raise ValueError("scope must be 'latest' or 'all'")


def product_detail(history: DataFrame, name: str) -> DataFrame:
    """One product's rows in the newest snapshot; null counts shown as 0."""
    latest = latest_snapshot(history).filter(F.col("name") == F.lit(name))
    return latest.select(
        "product_id", "variant_id", "size", "price",
        F.coalesce("stock_count", F.lit(0)).alias("stock_count"),
        "status", "category", "height", "width",
    )


def product_image(history: DataFrame, scope: str = "latest") -> DataFrame:
    """First image link of each name: earliest capture, then smallest link; nulls skipped."""
    rows = _scoped(history, scope).filter(F.col("name").isNotNull())
    has_link = F.col("image_link").isNotNull()
    first = rows.groupBy("name").agg(
        F.min_by("image_link", F.struct((~has_link).alias("missing"), "product_ts", "image_link")).alias("image_link")
    )
    return first.select("name", "image_link")


def size_options(history: DataFrame, name: str) -> DataFrame:
    """Distinct sizes of a product's priced rows, first letter capitalised, ascending."""
    rows = history.filter(
        (F.col("name") == F.lit(name)) & F.col("price").isNotNull() & F.col("size").isNotNull()
    )
    return rows.select(capitalize_first("size").alias("size_option")).distinct().orderBy("size_option")


def variant_series(history: DataFrame, name: str, size: str) -> DataFrame:
    """Price and stock of one (name, size) by date; the size is matched upper-cased."""
    rows = history.filter(
        (F.col("name") == F.lit(name)) & (F.col("size") == F.upper(F.lit(size))) & F.col("price").isNotNull()
    )
    return rows.select(
        "snapshot_date", "variant_id", "size", "price", F.coalesce("stock_count", F.lit(0)).alias("stock_count")
    ).orderBy("snapshot_date", "variant_id")


def with_business_date(df: DataFrame, ts_col: str = "product_ts", offset_hours: int = -5, name: str = "business_date") -> DataFrame:
    """Add the shop's calendar date of a UTC wall-clock timestamp (a fixed offset from UTC)."""
    shifted = F.col(ts_col) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    return df.withColumn(name, F.to_date(shifted))


def fill_stock_count(df: DataFrame) -> DataFrame:
    """Show an unknown stock count as 0, as the catalogue views do before filtering."""
    return df.withColumn("stock_count", F.coalesce(F.col("stock_count"), F.lit(0)))


def project_columns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Select columns in the given order under display labels ({column: label})."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


# ----------------------------------------------------------------------------- DuckDB oracle

_LATEST = HISTORY_CTES + ", latest AS (SELECT * FROM history WHERE snapshot_date = (SELECT max(snapshot_date) FROM history))\n"

CATALOG_SEARCH_SQL = _LATEST + """
SELECT product_id, variant_id, name, size, price, coalesce(stock_count, 0) AS stock_count, status, category, height, width
FROM latest
WHERE price >= 0 AND price <= (SELECT max(price) FROM latest) AND coalesce(stock_count, 0) BETWEEN 0 AND 999
"""

PRICE_BOUNDS_SQL = _LATEST + (
    "SELECT CAST(floor(min(price)) AS BIGINT) AS min_price, CAST(floor(max(price)) AS BIGINT) AS max_price FROM latest"
)

CATEGORY_OPTIONS_SQL = _LATEST + (
    "SELECT DISTINCT category FROM latest WHERE category IS NOT NULL ORDER BY category COLLATE \"C\""
)
STATUS_OPTIONS_SQL = _LATEST + (
    "SELECT DISTINCT status FROM latest WHERE status IS NOT NULL ORDER BY status COLLATE \"C\""
)
PRODUCT_NAMES_SQL = _LATEST + (
    "SELECT DISTINCT name FROM latest WHERE name IS NOT NULL ORDER BY name COLLATE \"C\""
)
PRODUCT_IMAGE_SQL = _LATEST + """
SELECT name, arg_min(image_link, (image_link IS NULL, product_ts, image_link)) AS image_link
FROM latest WHERE name IS NOT NULL GROUP BY name
"""
