"""Inferred sales and the revenue rollups built on them.

The shop publishes no orders, so a sale is inferred from a fall in stock count
between consecutive observations of a (name, size) series.  All rollups are
plain aggregates with map-side partial aggregation; monthly figures are derived
from the (much smaller) daily ones instead of rescanning the sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators.history import HISTORY_CTES
from stockroom.operators.series import history_series_previous

DIMENSIONS = ("category", "size")

# The highest count a cart shows; it stands for that many or more.
COUNT_CAP = 999

# History columns that comparisons between consecutive observations read.
SERIES_COLUMNS = ("name", "size", "product_ts", "snapshot_date", "variant_id", "product_id",
                  "stock_count", "price", "category", "status")


def previous_stock(history: DataFrame) -> DataFrame:
    """Each history row with the stock count of the previous observation of its (name, size)."""
    return history_series_previous(history, ["stock_count"]).drop("has_prev")


def inferred_sales(history: DataFrame) -> DataFrame:
    """One row per history row whose stock count fell since the previous observation.

    A null count, previous or current, is taken as 0: going out of stock sells the
    whole previous count, and first sightings, rises and delistings sell nothing.
    Revenue is units times the current row's whole-number price.
    """
    h = history.select("name", "size", "product_ts", "snapshot_date", "variant_id", "product_id",
                       "stock_count", "price", "category")
    prev = history_series_previous(h, ["stock_count"])
    units = F.coalesce(F.col("prev_stock_count"), F.lit(0)) - F.coalesce(F.col("stock_count"), F.lit(0))
    out = prev.withColumn("units_sold", units.cast("int")).filter(F.col("units_sold") > 0)
    out = out.withColumn("revenue", (F.col("units_sold") * F.col("price")).cast("decimal(21,0)"))
    return out.select(*schemas.column_names(schemas.SALES))


def reading_summaries(stock_readings: DataFrame) -> DataFrame:
    """Per variant: first and last count of its extra readings, units fallen and risen between them, and whether any was capped.

    Repeated readings count once, readings without a count not at all.
    """
    readings = stock_readings.filter(F.col("stock_count").isNotNull()).dropDuplicates(["variant_id", "read_at"])
    before = F.lag("stock_count").over(Window.partitionBy("variant_id").orderBy("read_at"))
    steps = readings.withColumn("_step", F.coalesce(F.col("stock_count") - before, F.lit(0)))
    return steps.groupBy("variant_id").agg(
        F.min_by("stock_count", "read_at").alias("_first"),
        F.max_by("stock_count", "read_at").alias("_last"),
        F.sum(F.greatest(-F.col("_step"), F.lit(0))).alias("_fallen"),
        F.sum(F.greatest("_step", F.lit(0))).alias("_risen"),
        F.max(F.col("stock_count") == COUNT_CAP).alias("_capped"),
    )


def sales_net_of_restocks(history: DataFrame, stock_readings: DataFrame) -> DataFrame:
    """Units sold and restocked per product size and day, with the readings taken between two runs.

    The readings of a variant follow its history row. All falls from one count to the next, up to
    the series' next row, are sales of that row's date, so a restock between two runs hides none.
    A count of 999 stands for 999 or more; ``capped`` marks sums that such a count makes estimates.
    """
    rows = history.select("name", "size", "product_ts", "snapshot_date", "variant_id", "product_id", "stock_count")
    count = F.coalesce("stock_count", F.lit(0))
    after = F.coalesce("_first", count)
    read = rows.join(reading_summaries(stock_readings), "variant_id", "left").withColumns({
        "fallen": F.coalesce("_fallen", F.lit(0)) + F.greatest(count - after, F.lit(0)),
        "risen": F.coalesce("_risen", F.lit(0)) + F.greatest(after - count, F.lit(0)),
        "left": F.coalesce("_last", count),
        "capped": F.coalesce("_capped", F.lit(False)) | (count == COUNT_CAP),
    }).drop("_first", "_last", "_fallen", "_risen", "_capped")
    pairs = history_series_previous(read, ["fallen", "risen", "left", "capped"]).filter("has_prev")
    total = pairs.groupBy("name", "size", "snapshot_date").agg(
        F.sum(F.col("prev_fallen") + F.greatest(F.col("prev_left") - count, F.lit(0))).cast("bigint").alias("units_sold"),
        F.sum(F.col("prev_risen") + F.greatest(count - F.col("prev_left"), F.lit(0))).cast("bigint").alias("units_restocked"),
        F.max(F.col("prev_capped") | (count == COUNT_CAP)).alias("capped"),
    )
    return total.filter(F.col("units_sold") > 0)


def restock_units_by_category_day(history: DataFrame) -> DataFrame:
    """Units added back to stock per category and day: rises between consecutive observations.

    The mirror of inferred sales over the same (name, size) series, with null
    counts as 0: a rise from the previous observation counts as restocked units
    on the later row's date.  A first sighting has nothing to rise from and does
    not count.  Only groups with a rise have a row.
    """
    h = history.select("name", "size", "product_ts", "snapshot_date", "variant_id", "product_id",
                       "stock_count", "category")
    prev = history_series_previous(h, ["stock_count"])
    rise = F.coalesce(F.col("stock_count"), F.lit(0)) - F.coalesce(F.col("prev_stock_count"), F.lit(0))
    rows = prev.withColumn("_rise", rise).filter(F.col("has_prev") & (F.col("_rise") > 0))
    agg = rows.groupBy("category", "snapshot_date").agg(F.sum("_rise").cast("bigint").alias("units_restocked"))
    return agg.select(
        "category",
        F.dayofmonth("snapshot_date").alias("day"),
        F.month("snapshot_date").alias("month"),
        F.year("snapshot_date").alias("year"),
        "units_restocked",
    )


def daily_revenue(sales: DataFrame, by: str) -> DataFrame:
    """Units and revenue per group value and day, with integer day, month and year."""
    agg = sales.groupBy(by, "snapshot_date").agg(
        F.sum("units_sold").alias("total_units"), F.sum("revenue").alias("total_revenue")
    )
    return agg.select(
        by,
        F.dayofmonth("snapshot_date").alias("day"),
        F.month("snapshot_date").alias("month"),
        F.year("snapshot_date").alias("year"),
        F.col("total_units").cast("bigint").alias("total_units"),
        F.col("total_revenue").cast("decimal(31,0)").alias("total_revenue"),
    )


def monthly_revenue(daily: DataFrame, by: str) -> DataFrame:
    """Monthly totals from the daily rollup (one row per group value, month and year)."""
    agg = daily.groupBy(by, "month", "year").agg(
        F.sum("total_units").alias("total_units"), F.sum("total_revenue").alias("total_revenue")
    )
    return agg.select(
        by,
        "month",
        "year",
        F.col("total_units").cast("bigint").alias("total_units"),
        F.col("total_revenue").cast("decimal(31,0)").alias("total_revenue"),
    )


def revenue_rollup(sales: DataFrame, by: str, period: str) -> DataFrame:
    """Sum of units and revenue by ``by`` ('category' or 'size') per 'day' or 'month'."""
    if by not in DIMENSIONS:
        raise ValueError(f"by must be one of {DIMENSIONS}")
    daily = daily_revenue(sales, by)
    if period == "day":
        return daily
    if period == "month":
        return monthly_revenue(daily, by)
    raise ValueError("period must be 'day' or 'month'")


def revenue_by_category_month(sales: DataFrame) -> DataFrame:
    return revenue_rollup(sales, "category", "month")


def revenue_by_category_day(sales: DataFrame) -> DataFrame:
    return revenue_rollup(sales, "category", "day")


def revenue_by_size_month(sales: DataFrame) -> DataFrame:
    return revenue_rollup(sales, "size", "month")


def revenue_by_size_day(sales: DataFrame) -> DataFrame:
    return revenue_rollup(sales, "size", "day")


def revenue_on_day(daily_rollup: DataFrame, by: str, day: dt.date | str) -> DataFrame:
    """Rows of a daily rollup for one date, with the group value renamed."""
    d = F.lit(day).cast("date")
    rows = daily_rollup.filter(
        (F.col("day") == F.dayofmonth(d)) & (F.col("month") == F.month(d)) & (F.col("year") == F.year(d))
    )
    return rows.select(F.col(by).alias("group_value"), "total_units", "total_revenue")


def _in_period(period) -> F.Column | None:
    """Filter for a period: None (all), (year, month), or a date."""
    if period is None:
        return None
    if isinstance(period, tuple):
        year, month = period
        return (F.year("snapshot_date") == year) & (F.month("snapshot_date") == month)
    return F.col("snapshot_date") == F.lit(period).cast("date")


def revenue_share(sales: DataFrame, by: str, period=None) -> DataFrame:
    """Each group's share of revenue and of units over a period.

    The grand totals are a one-row aggregate of the (small) grouped result joined
    back by a broadcast, one row by construction.
    """
    cond = _in_period(period)
    rows = sales if cond is None else sales.filter(cond)
    grouped = rows.groupBy(by).agg(
        F.sum("units_sold").cast("bigint").alias("total_units"),
        F.sum("revenue").cast("decimal(31,0)").alias("total_revenue"),
    )
    totals = grouped.agg(
        F.sum("total_units").alias("_all_units"), F.sum("total_revenue").alias("_all_revenue")
    )
    j = grouped.crossJoin(F.broadcast(totals))
    return j.select(
        by,
        "total_units",
        "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.nullif(F.col("_all_revenue").cast("double"), F.lit(0.0))).alias("revenue_share"),
        F.try_divide(F.col("total_units").cast("double"), F.nullif(F.col("_all_units").cast("double"), F.lit(0.0))).alias("units_share"),
    )


def revenue_rollup_all_levels(sales: DataFrame) -> DataFrame:
    """Daily, monthly and grand-total rows for both category and size in one pass.

    Sales are aggregated once to (category, size, date) and that small result
    (one row per category, size and day) is checkpointed, so the six branches
    read it instead of each recomputing the sales.
    """
    base = sales.groupBy("category", "size", "snapshot_date").agg(
        F.sum("units_sold").alias("u"), F.sum("revenue").alias("r")
    ).checkpoint()
    parts = []
    for dim in DIMENSIONS:
        daily = base.groupBy(dim, "snapshot_date").agg(F.sum("u").alias("u"), F.sum("r").alias("r"))
        parts.append(
            daily.select(
                F.lit(dim).alias("dimension"), F.lit("day").alias("level"), F.col(dim).alias("value"),
                F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month"),
                F.dayofmonth("snapshot_date").alias("day"), "u", "r",
            )
        )
        monthly = base.groupBy(dim, F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month")).agg(
            F.sum("u").alias("u"), F.sum("r").alias("r")
        )
        parts.append(
            monthly.select(
                F.lit(dim).alias("dimension"), F.lit("month").alias("level"), F.col(dim).alias("value"),
                "year", "month", F.lit(None).cast("int").alias("day"), "u", "r",
            )
        )
        total = base.agg(F.sum("u").alias("u"), F.sum("r").alias("r"))
        parts.append(
            total.select(
                F.lit(dim).alias("dimension"), F.lit("total").alias("level"), F.lit(None).cast("string").alias("value"),
                F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
                F.lit(None).cast("int").alias("day"), "u", "r",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "dimension", "level", "value", "year", "month", "day",
        F.col("u").cast("bigint").alias("total_units"), F.col("r").cast("decimal(31,0)").alias("total_revenue"),
    )


def top_variants_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling (name, size) keys by revenue in each month.

    Sales are first summed per key and month (partial aggregation spreads a hot
    key), so the ranking window sees one row per key and month.
    """
    per_key = sales.groupBy(
        F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month"), "name", "size"
    ).agg(
        F.sum("units_sold").cast("bigint").alias("total_units"),
        F.sum("revenue").cast("decimal(31,0)").alias("total_revenue"),
    ).filter(F.col("total_revenue").isNotNull())
    w = Window.partitionBy("year", "month").orderBy(
        F.col("total_revenue").desc(), F.col("name").asc_nulls_last(), F.col("size").asc_nulls_last()
    )
    ranked = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("year", "month", "rank", "name", "size", "total_units", "total_revenue")


def price_change_log(history: DataFrame) -> DataFrame:
    """Every change of whole-number price between consecutive observations of a key."""
    h = history.select("name", "size", "product_ts", "snapshot_date", "variant_id", "product_id",
                       "stock_count", "price")
    prev = history_series_previous(h, ["price"])
    changed = prev.filter(
        F.col("price").isNotNull() & F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))
    )
    return changed.select(
        "variant_id", "name", "size", "snapshot_date",
        F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
        ((F.col("price") - F.col("prev_price")) / F.col("prev_price")).cast("double").alias("change_pct"),
    )


def status_transition_matrix(history: DataFrame) -> DataFrame:
    """Monthly counts of status moves between consecutive observations of a key."""
    h = history.select("name", "size", "product_ts", "snapshot_date", "variant_id", "product_id",
                       "stock_count", "status")
    prev = history_series_previous(h, ["status"]).filter(F.col("has_prev"))
    return prev.groupBy(
        F.year("snapshot_date").alias("year"),
        F.month("snapshot_date").alias("month"),
        F.col("prev_status").alias("from_status"),
        F.col("status").alias("to_status"),
    ).agg(F.count(F.lit(1)).alias("transitions"))


# DuckDB oracle: the series window over the whole history, in the same order.
SALES_CTES = HISTORY_CTES + """, prev AS (
  SELECT name, product_ts, size, price, category, snapshot_date, stock_count,
    lag(stock_count) OVER (PARTITION BY name, size
      ORDER BY snapshot_date, product_ts, variant_id NULLS FIRST, product_id NULLS FIRST, stock_count NULLS FIRST) AS prev_count
  FROM history
), sales AS (
  SELECT name, product_ts, size, price, category,
    CAST(coalesce(prev_count, 0) - coalesce(stock_count, 0) AS INTEGER) AS units_sold,
    CAST(CAST(coalesce(prev_count, 0) - coalesce(stock_count, 0) AS INTEGER) * price AS DECIMAL(21,0)) AS revenue,
    snapshot_date
  FROM prev WHERE coalesce(prev_count, 0) - coalesce(stock_count, 0) > 0
)
"""

INFERRED_SALES_SQL = SALES_CTES + "SELECT * FROM sales"


def _rollup_sql(by: str, daily: bool) -> str:
    day = "CAST(day(snapshot_date) AS INTEGER) AS day, " if daily else ""
    day_group = "day(snapshot_date), " if daily else ""
    return SALES_CTES + (
        f"SELECT {by}, {day}CAST(month(snapshot_date) AS INTEGER) AS month, "
        f"CAST(year(snapshot_date) AS INTEGER) AS year, CAST(sum(units_sold) AS BIGINT) AS total_units, "
        f"CAST(sum(revenue) AS DECIMAL(31,0)) AS total_revenue FROM sales "
        f"GROUP BY {by}, {day_group}month(snapshot_date), year(snapshot_date)"
    )


REVENUE_BY_CATEGORY_MONTH_SQL = _rollup_sql("category", False)
REVENUE_BY_CATEGORY_DAY_SQL = _rollup_sql("category", True)
REVENUE_BY_SIZE_MONTH_SQL = _rollup_sql("size", False)
REVENUE_BY_SIZE_DAY_SQL = _rollup_sql("size", True)

PRICE_CHANGE_LOG_SQL = HISTORY_CTES + """, prev AS (
  SELECT variant_id, name, size, snapshot_date, price,
    lag(price) OVER (PARTITION BY name, size
      ORDER BY snapshot_date, product_ts, variant_id NULLS FIRST, product_id NULLS FIRST, stock_count NULLS FIRST) AS old_price
  FROM history
)
SELECT variant_id, name, size, snapshot_date, old_price, price AS new_price,
  CAST((price - old_price) AS DOUBLE) / CAST(old_price AS DOUBLE) AS change_pct
FROM prev WHERE price IS NOT NULL AND old_price IS NOT NULL AND price <> old_price
"""

STATUS_TRANSITION_MATRIX_SQL = HISTORY_CTES + """, prev AS (
  SELECT snapshot_date, status,
    lag(status) OVER w AS from_status,
    row_number() OVER w AS rn
  FROM history
  WINDOW w AS (PARTITION BY name, size
      ORDER BY snapshot_date, product_ts, variant_id NULLS FIRST, product_id NULLS FIRST, stock_count NULLS FIRST)
)
SELECT CAST(year(snapshot_date) AS INTEGER) AS year, CAST(month(snapshot_date) AS INTEGER) AS month,
  from_status, status AS to_status, CAST(count(*) AS BIGINT) AS transitions
FROM prev WHERE rn > 1
GROUP BY 1, 2, 3, 4
"""

TOP_VARIANTS_BY_REVENUE_SQL = SALES_CTES + """, per_key AS (
  SELECT CAST(year(snapshot_date) AS INTEGER) AS year, CAST(month(snapshot_date) AS INTEGER) AS month,
    name, size, CAST(sum(units_sold) AS BIGINT) AS total_units, CAST(sum(revenue) AS DECIMAL(31,0)) AS total_revenue
  FROM sales GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
    ORDER BY total_revenue DESC, name COLLATE "C" ASC NULLS LAST, size COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank
  FROM per_key WHERE total_revenue IS NOT NULL
)
SELECT year, month, rank, name, size, total_units, total_revenue FROM ranked WHERE rank <= 10
"""

RESTOCK_UNITS_BY_CATEGORY_DAY_SQL = HISTORY_CTES + """, prev AS (
  SELECT category, snapshot_date, stock_count, lag(stock_count) OVER series AS prev_count, row_number() OVER series AS place
  FROM history
  WINDOW series AS (PARTITION BY name, size
    ORDER BY snapshot_date, product_ts, variant_id NULLS FIRST, product_id NULLS FIRST, stock_count NULLS FIRST)
)
SELECT category, CAST(day(snapshot_date) AS INTEGER) AS day, CAST(month(snapshot_date) AS INTEGER) AS month,
  CAST(year(snapshot_date) AS INTEGER) AS year,
  CAST(sum(coalesce(stock_count, 0) - coalesce(prev_count, 0)) AS BIGINT) AS units_restocked
FROM prev WHERE place > 1 AND coalesce(stock_count, 0) - coalesce(prev_count, 0) > 0
GROUP BY category, snapshot_date
"""
