"""Availability: what is unavailable, and what changed against an earlier snapshot.

The comparison pairs each current row with the baseline rows of the same
(name, size).  The baseline is first reduced to one row per (name, size, status)
with a count, so the join fans out by the handful of distinct statuses, never
by the number of listings of a repeated name; the required repeats are then
generated locally from the count.  A hot key on the current side is split by
adaptive execution's skew-join handling, because the other side is tiny per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.status import OUT_OF_STOCK_EXACT, day_state, in_stock, not_in_stock
from stockroom.operators.history import HISTORY_CTES, latest_date, snapshot_on

COMPARISON_COLUMNS = [
    "name", "product_ts", "category", "status_before", "status_now", "link", "image_link",
    "price", "size", "height", "width",
]
COMPARISON = (
    "name string, product_ts timestamp_ntz, category string, status_before string, status_now string, "
    "link string, image_link string, price decimal(10,0), size string, height decimal(10,0), width decimal(10,0)"
)


def _empty(history: DataFrame, ddl: str) -> DataFrame:
    """A typed result without rows, for a history without any snapshot."""
    return history.sparkSession.createDataFrame([], ddl)


def unavailable(history: DataFrame) -> DataFrame:
    """History rows of all dates whose status does not say in stock; null statuses drop out."""
    return history.filter(not_in_stock("status"))


def _as_date(day) -> dt.date | None:
    if day is None or isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def _compare_counted(history: DataFrame, as_of: dt.date, baseline: dt.date | None) -> DataFrame:
    """Current rows left-joined to counted baseline statuses (``_n`` repeats per row)."""
    current = snapshot_on(history, as_of).select(
        "name", "product_ts", "category", F.col("status").alias("status_now"), "link", "image_link",
        "price", "size", "height", "width",
    )
    base = (
        snapshot_on(history, baseline)
        .filter(F.col("name").isNotNull() & F.col("size").isNotNull())
        .groupBy("name", "size", F.col("status").alias("status_before"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return current.join(base, ["name", "size"], "left")


def _expand(counted: DataFrame, columns: list[str]) -> DataFrame:
    """One output row per baseline match (one for a row without match)."""
    reps = F.sequence(F.lit(1), F.coalesce(F.col("_n"), F.lit(1)).cast("int"))
    return counted.withColumn("_rep", F.explode(reps)).select(*columns)


def resolve_as_of(history: DataFrame, as_of=None) -> dt.date | None:
    return _as_date(as_of) if as_of is not None else latest_date(history)


def compare_snapshots(history: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """Each current row with the statuses of the same (name, size) exactly ``days`` earlier.

    Null names or sizes never match; several baseline rows give several rows.
    """
    day = resolve_as_of(history, as_of)
    if day is None:
        return _empty(history, COMPARISON)
    counted = _compare_counted(history, day, day - dt.timedelta(days=days))
    return _expand(counted, COMPARISON_COLUMNS)


def _change_rows(history: DataFrame, cond, as_of=None, days: int = 3) -> DataFrame:
    day = resolve_as_of(history, as_of)
    cols = schemas.column_names(schemas.CHANGES)
    if day is None:
        return _empty(history, schemas.CHANGES)
    counted = _compare_counted(history, day, day - dt.timedelta(days=days))
    return _expand(counted.filter(cond), cols)


def is_restock():
    """In stock now; a known, not-in-stock status at the baseline."""
    return in_stock("status_now") & F.col("status_before").isNotNull() & not_in_stock("status_before")


def is_sell_out():
    """A known, not-in-stock status now; in stock at the baseline."""
    return F.col("status_now").isNotNull() & not_in_stock("status_now") & in_stock("status_before")


def is_new_arrival():
    """In stock now with no baseline status."""
    return in_stock("status_now") & F.col("status_before").isNull()


def restocked(history: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """In stock now; had a status ``days`` earlier and it was not in stock."""
    return _change_rows(history, is_restock(), as_of, days)


def sold_out(history: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """Not in stock now; in stock ``days`` earlier.  Delisted variants do not appear."""
    return _change_rows(history, is_sell_out(), as_of, days)


def new_arrivals(history: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """In stock now with no status ``days`` earlier (absent then, or status unknown)."""
    return _change_rows(history, is_new_arrival(), as_of, days)


def labelled_changes(history: DataFrame, as_of: dt.date | None, days: int = 3) -> DataFrame:
    """Counted comparison rows that changed, labelled 'restocked', 'sold_out' or 'new'.

    The three kinds are disjoint, so one comparison serves all three reports.  Without a date there are no rows.
    """
    counted = _compare_counted(history, as_of, as_of - dt.timedelta(days=days) if as_of else None)
    change = (
        F.when(is_restock(), F.lit("restocked"))
        .when(is_sell_out(), F.lit("sold_out"))
        .when(is_new_arrival(), F.lit("new"))
    )
    return counted.withColumn("change", change).filter(F.col("change").isNotNull())


def change_rows(labelled: DataFrame, change: str) -> DataFrame:
    """Rows of one kind of change from :func:`labelled_changes`, repeats expanded."""
    return _expand(labelled.filter(F.col("change") == F.lit(change)), schemas.column_names(schemas.CHANGES))


def availability_changes(history: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """Restocked, sold-out and new rows in one report, labelled by kind of change."""
    day = resolve_as_of(history, as_of)
    cols = ["change", "name", "size", "price", "category"]
    if day is None:
        return _empty(history, "change string, name string, size string, price decimal(10,0), category string")
    return _expand(labelled_changes(history, day, days), cols)


def compare_with_nearest_baseline(history: DataFrame, as_of=None, days: int = 3) -> DataFrame:
    """As :func:`compare_snapshots`, against the newest snapshot at least ``days`` older."""
    day = resolve_as_of(history, as_of)
    cols = COMPARISON_COLUMNS + ["baseline_date"]
    if day is None:
        return _empty(history, COMPARISON + ", baseline_date date")
    limit = day - dt.timedelta(days=days)
    baseline = latest_date(history.filter(F.col("snapshot_date") <= F.lit(limit)))
    counted = _compare_counted(history, day, baseline)
    counted = counted.withColumn("baseline_date", F.lit(baseline).cast("date"))
    return _expand(counted, cols)


# ----------------------------------------------------------------------------- day states


def day_states(history: DataFrame) -> DataFrame:
    """One row per (name, size) and date with state 'in' or 'out'; ignored days dropped.

    A day is 'in' when any row that day is in stock, 'out' when none is but some
    row has a status.  Aggregating first gives at most one row per key and day,
    so later windows over a key are bounded by the length of the calendar.
    """
    per_day = history.groupBy("name", "size", "snapshot_date").agg(
        F.max(in_stock("status")).alias("_any_in"),
        F.max(F.col("status").isNotNull()).alias("_any_status"),
    )
    return per_day.select(
        "name", "size", "snapshot_date", day_state(F.col("_any_in"), F.col("_any_status")).alias("state")
    ).filter(F.col("state").isNotNull())


def stockout_episodes(history: DataFrame) -> DataFrame:
    """Maximal runs of 'out' days per key, with whether the key came back in stock."""
    states = day_states(history)
    by_key = Window.partitionBy("name", "size").orderBy("snapshot_date")
    by_key_state = Window.partitionBy("name", "size", "state").orderBy("snapshot_date")
    numbered = states.withColumns(
        {
            "_run": F.row_number().over(by_key) - F.row_number().over(by_key_state),
            "_last_day": F.max("snapshot_date").over(Window.partitionBy("name", "size")),
        }
    )
    runs = numbered.filter(F.col("state") == "out").groupBy("name", "size", "_run").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days_out"),
        F.max("_last_day").alias("_last_day"),
    )
    return runs.select(
        "name", "size", "start_date", "end_date", "days_out",
        (F.col("end_date") < F.col("_last_day")).alias("restocked"),
    )


def return_promise_delays(history: DataFrame) -> DataFrame:
    """How often and how soon product sizes come back after each status that promises a return.

    A promise is a status other than exactly 'Out of stock' shown on an 'out' day; it is made
    once per run of 'out' days, on the first day that shows it, and kept if an 'in' day follows.
    That day also tells the runs of a key apart.
    """
    promised = F.when(F.col("status") != "Out of stock", F.col("status"))
    days = history.groupBy("name", "size", "snapshot_date").agg(
        F.max(in_stock("status")).alias("_any_in"),
        F.max(F.col("status").isNotNull()).alias("_any_status"),
        F.collect_set(promised).alias("_promises"),
    ).withColumn("_state", day_state(F.col("_any_in"), F.col("_any_status")))
    from_last = Window.partitionBy("name", "size").orderBy(F.desc("snapshot_date"))
    back = F.min(F.when(F.col("_state") == "in", F.col("snapshot_date"))).over(from_last)
    out = days.withColumn("_back", back).filter(F.col("_state") == "out")
    made = (
        out.select("name", "size", "snapshot_date", "_back", F.explode("_promises").alias("status"))
        .groupBy("name", "size", "_back", "status")
        .agg(F.min("snapshot_date").alias("_made"))
    )
    delay = F.datediff("_back", "_made")
    return made.groupBy("status").agg(
        F.count(F.lit(1)).alias("promises"),
        F.count("_back").alias("kept"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"),
    )


def availability_alerts(history: DataFrame) -> DataFrame:
    """One row per key and day whose state differs from the key's previous state."""
    states = day_states(history)
    w = Window.partitionBy("name", "size").orderBy("snapshot_date")
    moved = states.withColumn("from_state", F.lag("state").over(w))
    return moved.filter(F.col("from_state").isNotNull() & (F.col("from_state") != F.col("state"))).select(
        "name", "size", "snapshot_date", "from_state", F.col("state").alias("to_state")
    )


def returning_options(unavailable_rows: DataFrame) -> DataFrame:
    """Distinct statuses of the newest unavailable rows, less the exact 'Out of stock'."""
    latest = snapshot_on(unavailable_rows, latest_date(unavailable_rows))
    return (
        latest.filter(F.col("status") != F.lit(OUT_OF_STOCK_EXACT))
        .select("status")
        .distinct()
        .orderBy("status")
    )


def returning_variants(unavailable_rows: DataFrame, status: str) -> DataFrame:
    """Newest unavailable rows carrying one chosen status, matched exactly."""
    latest = snapshot_on(unavailable_rows, latest_date(unavailable_rows))
    return latest.filter(F.col("status") == F.lit(status)).select(
        "variant_id", "name", "category", "size", "height", "width", "status"
    )


# ----------------------------------------------------------------------------- DuckDB oracle

UNAVAILABLE_VARIANTS_SQL = HISTORY_CTES + (
    "SELECT * FROM history WHERE status IS NOT NULL AND NOT contains(lower(status), 'in stock')"
)

_DAY_STATES_CTES = HISTORY_CTES + """, per_day AS (
  SELECT name, size, snapshot_date,
    CASE WHEN bool_or(contains(lower(status), 'in stock')) THEN 'in'
         WHEN bool_or(status IS NOT NULL) THEN 'out' END AS state
  FROM history GROUP BY name, size, snapshot_date
), states AS (SELECT * FROM per_day WHERE state IS NOT NULL)
"""

STOCKOUT_EPISODES_SQL = _DAY_STATES_CTES + """, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY name, size ORDER BY snapshot_date)
          - row_number() OVER (PARTITION BY name, size, state ORDER BY snapshot_date) AS run,
         max(snapshot_date) OVER (PARTITION BY name, size) AS last_day
  FROM states
)
SELECT name, size, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
  CAST(count(*) AS INTEGER) AS days_out, max(snapshot_date) < max(last_day) AS restocked
FROM numbered WHERE state = 'out' GROUP BY name, size, run
"""

AVAILABILITY_ALERTS_SQL = _DAY_STATES_CTES + """, moved AS (
  SELECT *, lag(state) OVER (PARTITION BY name, size ORDER BY snapshot_date) AS from_state FROM states
)
SELECT name, size, snapshot_date, from_state, state AS to_state FROM moved
WHERE from_state IS NOT NULL AND from_state <> state
"""

_LATEST_UNAVAILABLE = HISTORY_CTES + """, unavail AS (
  SELECT * FROM history WHERE status IS NOT NULL AND NOT contains(lower(status), 'in stock')
), latest AS (SELECT * FROM unavail WHERE snapshot_date = (SELECT max(snapshot_date) FROM unavail))
"""

RETURNING_OPTIONS_SQL = _LATEST_UNAVAILABLE + (
    "SELECT DISTINCT status FROM latest WHERE status <> 'Out of stock' ORDER BY status COLLATE \"C\""
)

RETURNING_VARIANTS_SQL = _LATEST_UNAVAILABLE + (
    "SELECT variant_id, name, category, size, height, width, status FROM latest "
    "WHERE status = 'Returning to stock next week'"
)
