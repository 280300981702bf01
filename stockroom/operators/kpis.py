"""Stock and sales indicators per key, category or day.

Keys are (name, size) with null equal to null.  Every indicator first reduces
rows with a grouped aggregate (partial aggregation absorbs a hot key), then
joins the per-key or per-date summaries, which are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.ids import packed
from stockroom.functions.status import in_stock
from stockroom.operators.availability import day_states
from stockroom.operators.availability import resolve_as_of
from stockroom.operators.history import HISTORY_CTES, snapshot_on
from stockroom.operators.sales import SALES_CTES


def _key_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (name, size) with nulls equal; keep the left side's key columns."""
    r = right.withColumnsRenamed({"name": "_r_name", "size": "_r_size"})
    cond = left["name"].eqNullSafe(r["_r_name"]) & left["size"].eqNullSafe(r["_r_size"])
    return left.join(r, cond, how).drop("_r_name", "_r_size")


def variant_lifecycle(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Per name and size: first listing, first day out of stock, last sighting and all inferred units.

    The three inputs are stacked and aggregated once, so each is read once and nulls in a key equal each other.
    """
    none = F.lit(None).cast("date")
    listed = history.select("name", "size", F.col("snapshot_date").alias("_listed"), none.alias("_out"), F.lit(0).alias("_units"))
    out = day_states(history).filter(F.col("state") == "out").select("name", "size", none, "snapshot_date", F.lit(0))
    sold = sales.select("name", "size", none, none, "units_sold")
    return listed.union(out).union(sold).groupBy("name", "size").agg(
        F.min("_listed").alias("first_listed"), F.min("_out").alias("first_stockout"),
        F.max("_listed").alias("last_seen"), F.sum("_units").cast("bigint").alias("total_units"),
    )


def days_of_cover(history: DataFrame, sales: DataFrame, as_of=None, window: int = 7) -> DataFrame:
    """Days current stock lasts at the sales rate of the last ``window`` days, per key."""
    day = resolve_as_of(history, as_of)
    on_hand = snapshot_on(history, day).groupBy("name", "size").agg(
        F.sum(F.coalesce("stock_count", F.lit(0))).cast("bigint").alias("on_hand")
    )
    start = day - dt.timedelta(days=window) if day else None
    recent = sales.filter((F.col("snapshot_date") > F.lit(start)) & (F.col("snapshot_date") <= F.lit(day)))
    units = recent.groupBy("name", "size").agg(F.sum("units_sold").cast("bigint").alias("units_window"))
    j = _key_join(on_hand, units, "left").withColumn("units_window", F.coalesce("units_window", F.lit(0)).cast("bigint"))
    cover = F.when(
        F.col("units_window") != 0, F.col("on_hand") / (F.col("units_window") / F.lit(float(window)))
    )
    return j.select("name", "size", "on_hand", "units_window", cover.cast("double").alias("days_of_cover"))


def sell_through_by_category_month(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Units sold in a month against units sold plus units on hand at the month's last snapshot."""
    ym = [F.year("snapshot_date").alias("year"), F.month("snapshot_date").alias("month")]
    month_end = history.groupBy(*ym).agg(F.max("snapshot_date").alias("_end"))
    at_end = history.join(month_end, history["snapshot_date"] == month_end["_end"], "inner")
    on_hand = at_end.groupBy("category", "year", "month").agg(
        F.sum(F.coalesce("stock_count", F.lit(0))).cast("bigint").alias("on_hand")
    )
    groups = history.select("category", *ym).distinct()
    sold = sales.groupBy("category", *ym).agg(F.sum("units_sold").cast("bigint").alias("units_sold"))
    keys = ["category", "year", "month"]

    def cond(a, b):
        return a["category"].eqNullSafe(b["category"]) & (a["year"] == b["year"]) & (a["month"] == b["month"])

    j = groups.join(sold, cond(groups, sold), "left").select(
        groups["category"], groups["year"], groups["month"], sold["units_sold"]
    )
    j = j.join(on_hand, cond(j, on_hand), "left").select(
        j["category"], j["year"], j["month"],
        F.coalesce(j["units_sold"], F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(on_hand["on_hand"], F.lit(0)).cast("bigint").alias("on_hand"),
    )
    denom = F.col("units_sold") + F.col("on_hand")
    return j.select(
        *keys, "units_sold", "on_hand",
        F.when(denom != 0, F.col("units_sold") / denom).cast("double").alias("sell_through"),
    )


def category_stock_summary(history: DataFrame, as_of=None) -> DataFrame:
    """Per category on one date: variants listed and in stock, units and stock value."""
    day = resolve_as_of(history, as_of)
    rows = snapshot_on(history, day)
    value = F.when(F.col("stock_count").isNotNull() & F.col("price").isNotNull(), F.col("stock_count") * F.col("price"))
    return rows.groupBy("category").agg(
        F.count("variant_id").alias("variants"),
        F.count(F.when(F.col("variant_id").isNotNull() & in_stock("status"), 1)).alias("in_stock"),
        F.sum(F.coalesce("stock_count", F.lit(0))).cast("bigint").alias("units_on_hand"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(31,0)").alias("stock_value"),
    )


def daily_catalog_kpis(history: DataFrame, sales: DataFrame) -> DataFrame:
    """Headline numbers per snapshot date: products, variants, in-stock share, units, revenue."""
    per_day = history.groupBy("snapshot_date").agg(
        F.countDistinct(packed(F.col("product_id"))).alias("products"),
        F.count("variant_id").alias("variants"),
        F.count(F.when(F.col("variant_id").isNotNull() & in_stock("status"), 1)).alias("_in"),
    )
    sold = sales.groupBy("snapshot_date").agg(
        F.sum("units_sold").alias("_units"), F.sum("revenue").alias("_revenue")
    )
    j = per_day.join(sold, "snapshot_date", "left")
    return j.select(
        "snapshot_date",
        F.col("products").cast("bigint").alias("products"),
        F.col("variants").cast("bigint").alias("variants"),
        F.when(F.col("variants") > 0, F.col("_in") / F.col("variants")).cast("double").alias("in_stock_share"),
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(31,0)").alias("revenue"),
    )


def catalog_churn(history: DataFrame) -> DataFrame:
    """Per snapshot date: keys listed, keys seen for the first time, keys gone since the previous snapshot.

    The table of snapshot dates (one row per calendar day at most) is joined
    back, broadcast by adaptive execution when small; the per-key windows run
    over one row per key and date.
    """
    listed = history.select("name", "size", "snapshot_date").distinct()
    dates = listed.select("snapshot_date").distinct()
    next_date = dates.withColumn(
        "_next_snapshot", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    )
    by_key = Window.partitionBy("name", "size").orderBy("snapshot_date")
    keyed = listed.withColumns(
        {"_key_next": F.lead("snapshot_date").over(by_key), "_key_first": F.min("snapshot_date").over(Window.partitionBy("name", "size"))}
    ).join(next_date, "snapshot_date")
    dropped = (
        keyed.filter(
            F.col("_next_snapshot").isNotNull()
            & (F.col("_key_next").isNull() | (F.col("_key_next") != F.col("_next_snapshot")))
        )
        .groupBy(F.col("_next_snapshot").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    per_day = keyed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("_key_first") == F.col("snapshot_date"), 1)).alias("first_seen"),
    )
    return per_day.join(dropped, "snapshot_date", "left").select(
        "snapshot_date",
        F.col("listed").cast("bigint").alias("listed"),
        F.col("first_seen").cast("bigint").alias("first_seen"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
    )


def delisted_variants(history: DataFrame, as_of=None) -> DataFrame:
    """Keys absent on ``as_of`` whose last sighting is earlier, with that sighting's status and price."""
    day = resolve_as_of(history, as_of)
    last = history.groupBy("name", "size").agg(
        F.max_by(
            F.struct("snapshot_date", "status", "price"),
            F.struct("snapshot_date", "product_ts", "variant_id", "product_id"),
        ).alias("_last")
    )
    return last.filter(F.col("_last.snapshot_date") < F.lit(day)).select(
        "name", "size",
        F.col("_last.snapshot_date").alias("last_seen"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.price").alias("last_price"),
    )


# ----------------------------------------------------------------------------- DuckDB oracle

_ASOF = ", cur AS (SELECT max(snapshot_date) AS d FROM history)\n"

DAYS_OF_COVER_SQL = SALES_CTES + _ASOF + """, oh AS (
  SELECT name, size, CAST(sum(coalesce(stock_count, 0)) AS BIGINT) AS on_hand FROM history
  WHERE snapshot_date = (SELECT d FROM cur) GROUP BY name, size
), u AS (
  SELECT name, size, CAST(sum(units_sold) AS BIGINT) AS units_window FROM sales
  WHERE snapshot_date > (SELECT d - INTERVAL 7 DAY FROM cur) AND snapshot_date <= (SELECT d FROM cur)
  GROUP BY name, size
)
SELECT oh.name, oh.size, oh.on_hand, coalesce(u.units_window, 0) AS units_window,
  CASE WHEN coalesce(u.units_window, 0) <> 0 THEN oh.on_hand / (u.units_window / 7.0) END AS days_of_cover
FROM oh LEFT JOIN u ON oh.name IS NOT DISTINCT FROM u.name AND oh.size IS NOT DISTINCT FROM u.size
"""

SELL_THROUGH_BY_CATEGORY_MONTH_SQL = SALES_CTES + """, g AS (
  SELECT DISTINCT category, CAST(year(snapshot_date) AS INTEGER) AS year, CAST(month(snapshot_date) AS INTEGER) AS month FROM history
), ends AS (
  SELECT year(snapshot_date) AS y, month(snapshot_date) AS m, max(snapshot_date) AS e FROM history GROUP BY 1, 2
), oh AS (
  SELECT category, year(snapshot_date) AS y, month(snapshot_date) AS m, sum(coalesce(stock_count, 0)) AS on_hand
  FROM history WHERE snapshot_date IN (SELECT e FROM ends) GROUP BY 1, 2, 3
), sold AS (
  SELECT category, year(snapshot_date) AS y, month(snapshot_date) AS m, sum(units_sold) AS units FROM sales GROUP BY 1, 2, 3
)
SELECT g.category, g.year, g.month, CAST(coalesce(sold.units, 0) AS BIGINT) AS units_sold,
  CAST(coalesce(oh.on_hand, 0) AS BIGINT) AS on_hand,
  CASE WHEN coalesce(sold.units, 0) + coalesce(oh.on_hand, 0) <> 0
       THEN coalesce(sold.units, 0) / (coalesce(sold.units, 0) + coalesce(oh.on_hand, 0)) END AS sell_through
FROM g
LEFT JOIN sold ON sold.category IS NOT DISTINCT FROM g.category AND sold.y = g.year AND sold.m = g.month
LEFT JOIN oh ON oh.category IS NOT DISTINCT FROM g.category AND oh.y = g.year AND oh.m = g.month
"""

CATEGORY_STOCK_SUMMARY_SQL = HISTORY_CTES + _ASOF + """
SELECT category, count(variant_id) AS variants,
  count(CASE WHEN variant_id IS NOT NULL AND contains(lower(status), 'in stock') THEN 1 END) AS in_stock,
  CAST(sum(coalesce(stock_count, 0)) AS BIGINT) AS units_on_hand,
  CAST(coalesce(sum(CASE WHEN stock_count IS NOT NULL AND price IS NOT NULL THEN stock_count * price END), 0) AS DECIMAL(31,0)) AS stock_value
FROM history WHERE snapshot_date = (SELECT d FROM cur) GROUP BY category
"""

DAILY_CATALOG_KPIS_SQL = SALES_CTES + """, d AS (
  SELECT snapshot_date, count(DISTINCT product_id) AS products, count(variant_id) AS variants,
    count(CASE WHEN variant_id IS NOT NULL AND contains(lower(status), 'in stock') THEN 1 END) AS n_in
  FROM history GROUP BY snapshot_date
), s AS (
  SELECT snapshot_date, sum(units_sold) AS units, sum(revenue) AS revenue FROM sales GROUP BY snapshot_date
)
SELECT d.snapshot_date, CAST(products AS BIGINT) AS products, CAST(variants AS BIGINT) AS variants,
  CASE WHEN variants > 0 THEN n_in / variants END AS in_stock_share,
  CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold, CAST(coalesce(s.revenue, 0) AS DECIMAL(31,0)) AS revenue
FROM d LEFT JOIN s USING (snapshot_date)
"""

CATALOG_CHURN_SQL = HISTORY_CTES + """, k AS (SELECT DISTINCT name, size, snapshot_date FROM history),
dates AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM k)),
firsts AS (SELECT name, size, min(snapshot_date) AS f FROM k GROUP BY name, size)
SELECT d.snapshot_date,
  (SELECT count(*) FROM k WHERE k.snapshot_date = d.snapshot_date) AS listed,
  (SELECT count(*) FROM firsts WHERE f = d.snapshot_date) AS first_seen,
  coalesce((SELECT count(*) FROM k a WHERE a.snapshot_date = d.prev AND NOT EXISTS (
     SELECT 1 FROM k b WHERE b.snapshot_date = d.snapshot_date
       AND b.name IS NOT DISTINCT FROM a.name AND b.size IS NOT DISTINCT FROM a.size)), 0) AS dropped
FROM dates d
"""

DELISTED_VARIANTS_SQL = HISTORY_CTES + _ASOF + """, last AS (
  SELECT name, size, arg_max({'d': snapshot_date, 's': status, 'p': price},
    (snapshot_date, product_ts, variant_id IS NOT NULL, coalesce(variant_id, ''), product_id)) AS l
  FROM history GROUP BY name, size
)
SELECT name, size, l.d AS last_seen, l.s AS last_status, l.p AS last_price
FROM last WHERE l.d < (SELECT d FROM cur)
"""
