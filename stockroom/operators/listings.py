"""What became of product sizes and listings over the snapshots: returns, shifts in demand, sales by page link.

Each operator first reduces the history to one row per series and snapshot date, so its
windows are bounded by the length of the calendar, however often a name is listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.status import day_state, in_stock
from stockroom.operators.history import HISTORY_CTES
from stockroom.operators.sales import SALES_CTES

KEY = ("name", "size")


def relistings(history: DataFrame) -> DataFrame:
    """Product sizes that came back after missing from at least one snapshot, beside their own last sighting."""
    said = F.coalesce(in_stock("status"), F.lit(False))
    listed = history.groupBy(*KEY, "snapshot_date").agg(F.min("price").alias("price"), F.max(said).alias("in_stock"))
    dates = history.select(F.col("snapshot_date").alias("_date")).distinct()
    dates = dates.withColumn("_no", F.row_number().over(Window.orderBy("_date")))  # one row per snapshot
    seen = F.struct("snapshot_date", "_no", "price", "in_stock")
    series = listed.join(dates, F.col("snapshot_date") == F.col("_date")).withColumn(
        "last", F.lag(seen).over(Window.partitionBy(*KEY).orderBy("snapshot_date")))
    missed = F.col("_no") - F.col("last._no") - 1
    return series.where(missed > 0).select(
        *KEY, F.col("snapshot_date").alias("relisted_on"), F.col("last.snapshot_date").alias("last_seen"), missed.cast("int").alias("missed"),
        F.col("last.price").alias("price_before"), F.col("price").alias("price_now"),
        F.col("last.in_stock").alias("in_stock_before"), F.col("in_stock").alias("in_stock_now"))


def return_time_curves(history: DataFrame) -> DataFrame:
    """Share of stock-outs that still last after so many days, per category and first status (Kaplan-Meier estimate).

    A stock-out that is still open counts as long as it was watched, and says nothing about later days.
    """
    days = history.groupBy(*KEY, "snapshot_date").agg(
        F.max(in_stock("status")).alias("_any_in"), F.max(F.col("status").isNotNull()).alias("_any_status"),
        F.min("category").alias("category"), F.min("status").alias("status"))
    days = days.withColumn("_state", day_state(F.col("_any_in"), F.col("_any_status"))).where("_state is not null")
    series = Window.partitionBy(*KEY).orderBy("snapshot_date")
    onward = series.rowsBetween(0, Window.unboundedFollowing)
    days = days.withColumns({
        "_before": F.lag("_state").over(series),
        "_back": F.min(F.when(F.col("_state") == "in", F.col("snapshot_date"))).over(onward),
        "_watched": F.max("snapshot_date").over(onward)})
    starts = days.where("_state = 'out' and (_before is null or _before = 'in')")
    lengths = starts.groupBy("category", "status", F.datediff(F.coalesce("_back", "_watched"), "snapshot_date").alias("days")).agg(
        F.count(F.lit(1)).alias("_episodes"), F.count("_back").alias("returned"))
    from_start = lengths.select("category", "status").distinct().withColumns({c: F.lit(0) for c in ("days", "_episodes", "returned")})
    lengths = lengths.unionByName(from_start).groupBy("category", "status", "days").agg(F.sum("_episodes").alias("_episodes"), F.sum("returned").alias("returned"))
    group = Window.partitionBy("category", "status")  # one row per length of time
    rows = lengths.withColumn("at_risk", F.sum("_episodes").over(group.orderBy(F.desc("days")))).where("days = 0 or returned > 0")
    rows = rows.withColumn("still_out", F.product(1 - F.col("returned") / F.col("at_risk")).over(group.orderBy("days")))
    return rows.select("category", "status", "days", "at_risk", "returned", "still_out")


def demand_shifts(history: DataFrame, sales: DataFrame, least_days: int = 7, least_explained: float = 0.2) -> DataFrame:
    """The day on which each product size's daily sales changed their level most, if that explains enough of them.

    The best split leaves the least squared error around the two means, so it explains the most. All sums are whole
    numbers, so equally good splits compare as equal and the earliest is taken.
    """
    listed = history.select(*KEY, "snapshot_date").distinct().withColumn("units", F.lit(0))
    daily = listed.unionByName(sales.select(*KEY, "snapshot_date", F.col("units_sold").alias("units")))
    daily = daily.groupBy(*KEY, "snapshot_date").agg(F.sum("units").alias("units"))
    whole, before = Window.partitionBy(*KEY), Window.partitionBy(*KEY).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    splits = daily.withColumns({
        "n": F.count(F.lit(1)).over(whole), "total": F.sum("units").over(whole), "squares": F.sum(F.col("units") * F.col("units")).over(whole),
        "n1": F.count(F.lit(1)).over(before), "sum1": F.sum("units").over(before)})
    n, total, n1, sum1 = (F.col(c) for c in ("n", "total", "n1", "sum1"))
    spread = n * F.col("squares") - total * total
    splits = splits.where((n1 >= least_days) & (n - n1 >= least_days) & (spread > 0))
    lead = n * sum1 - n1 * total
    splits = splits.withColumn("gain", (lead * lead) / (n1 * (n - n1)))
    best = splits.withColumn("_rank", F.row_number().over(whole.orderBy(F.desc("gain"), "snapshot_date"))).where("_rank = 1")
    return best.select(
        *KEY, F.col("snapshot_date").alias("shift_date"), (sum1 / n1).alias("level_before"), ((total - sum1) / (n - n1)).alias("level_after"),
        (F.col("gain") / spread).alias("explained")).where(F.col("explained") >= least_explained)


def sales_by_listing(history: DataFrame) -> DataFrame:
    """Units sold per page link, size and day: falls of the listing's stock count since its last sighting.

    A link belongs to one listing, while names may be shared or change, so equal names cause no false sales. A link
    shown several times a day counts once, with its greatest count.
    """
    rows = history.where("link is not null").groupBy("link", "size", "snapshot_date").agg(
        F.coalesce(F.max("stock_count"), F.lit(0)).alias("count"), F.min("name").alias("name"), F.max("price").alias("price"))
    before = F.lag("count").over(Window.partitionBy("link", "size").orderBy("snapshot_date"))
    sold = rows.withColumn("units_sold", (before - F.col("count")).cast("int")).where("units_sold > 0")
    return sold.select("link", "size", "snapshot_date", "name", "price", "units_sold",
                       (F.col("units_sold") * F.col("price")).cast("decimal(21,0)").alias("revenue"))


# ----------------------------------------------------------------------------- DuckDB statements

RELISTINGS_SQL = HISTORY_CTES + """, dates AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS no FROM (SELECT DISTINCT snapshot_date FROM history)
), listed AS (
  SELECT name, size, snapshot_date, any_value(no) AS no, min(price) AS price,
    coalesce(bool_or(contains(lower(status), 'in stock')), false) AS stocked
  FROM history JOIN dates USING (snapshot_date) GROUP BY name, size, snapshot_date
), series AS (
  SELECT *, lag(no) OVER s AS last_no, lag(snapshot_date) OVER s AS last_seen, lag(price) OVER s AS last_price, lag(stocked) OVER s AS last_stocked
  FROM listed WINDOW s AS (PARTITION BY name, size ORDER BY snapshot_date)
)
SELECT name, size, snapshot_date AS relisted_on, last_seen, CAST(no - last_no - 1 AS INTEGER) AS missed, last_price AS price_before,
  price AS price_now, last_stocked AS in_stock_before, stocked AS in_stock_now
FROM series WHERE no - last_no > 1
"""

SALES_BY_LISTING_SQL = HISTORY_CTES + """, series AS (
  SELECT link, size, snapshot_date, coalesce(max(stock_count), 0) AS units, min(name COLLATE "C") AS name, max(price) AS price
  FROM history WHERE link IS NOT NULL GROUP BY link, size, snapshot_date
), sold AS (
  SELECT *, CAST(lag(units) OVER (PARTITION BY link, size ORDER BY snapshot_date) - units AS INTEGER) AS units_sold FROM series
)
SELECT link, size, snapshot_date, name, price, units_sold, CAST(units_sold * price AS DECIMAL(21,0)) AS revenue FROM sold WHERE units_sold > 0
"""

DEMAND_SHIFTS_SQL = SALES_CTES + """, daily AS (
  SELECT name, size, snapshot_date, CAST(sum(units) AS DOUBLE) AS units FROM (
    SELECT DISTINCT name, size, snapshot_date, 0 AS units FROM history
    UNION ALL SELECT name, size, snapshot_date, units_sold FROM sales
  ) GROUP BY name, size, snapshot_date
), series AS (
  SELECT name, size, list(snapshot_date ORDER BY snapshot_date) AS days, list(units ORDER BY snapshot_date) AS u FROM daily GROUP BY name, size
), splits AS (
  SELECT name, size, days[k + 1] AS shift_date, list_avg(u[:k]) AS a, list_avg(u[k + 1:]) AS b, list_var_pop(u) * len(u) AS spread,
    list_var_pop(u[:k]) * k + list_var_pop(u[k + 1:]) * (len(u) - k) AS error
  FROM series, unnest(range(7, len(u) - 6)) AS r(k)
), best AS (
  SELECT *, row_number() OVER (PARTITION BY name, size ORDER BY round(error, 6), shift_date) AS place FROM splits WHERE spread > 0
)
SELECT name, size, shift_date, a AS level_before, b AS level_after, 1 - error / spread AS explained
FROM best WHERE place = 1 AND 1 - error / spread >= 0.2
"""
