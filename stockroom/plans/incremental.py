"""Incremental upkeep: apply arriving loads to bronze and rework only what they change.

A load is a set of staged rows of one table sharing a ``loaded_at``.  For each
snapshot date the bronze rows are those of the latest load seen so far; a later
load replaces the date, an earlier one is ignored, and rows carrying the same
load time as the stored ones (a load split over several arrivals) are merged.
A small load register, one row per table and date, records which load won.

Sales compare each observation of a (name, size) series with the one before, so a
changed date changes that date's sales and those of each series' next observation,
however many days later that is.  :class:`SeriesMaintainer` finds these days in a
small table of the days each series was seen on, reads only the dates that hold
them or the observations before them, and replaces only the dates whose rows change.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.parsing import wall_clock
from stockroom.operators import availability as av
from stockroom.operators import bronze
from stockroom.operators import history as hist
from stockroom.operators import sales as sl
from stockroom.sources.store import Warehouse, scratch_dir

# Bronze transform and table of each staged entity.
ENTITIES = {
    "product": (bronze.bronze_product, "bronze_product", ["name", "product_id"]),
    "variant": (bronze.bronze_variant, "bronze_variant", ["name", "variant_id"]),
    "stock": (bronze.bronze_stock, "bronze_stock", ["variant_id", "stock_id"]),
}
REGISTER = "load_register"
REGISTER_DDL = "table_name string, snapshot_date date, loaded_at timestamp_ntz"
DAY_KEYS = ("name", "size", "snapshot_date")
DAY_DDL = "name string, size string, snapshot_date date"
DATES_DDL = "snapshot_date date"


def restrict_to_days(df: DataFrame, days: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``df`` whose (name, size, snapshot_date), nulls equal, is (or with ``keep=False`` is not) in ``days``."""
    d = days.select(*[F.col(c).alias(f"_d_{c}") for c in DAY_KEYS])
    same = reduce(lambda a, b: a & b, (df[c].eqNullSafe(d[f"_d_{c}"]) for c in DAY_KEYS))
    return df.join(d, same, "left_semi" if keep else "left_anti")


def days_to_rework(stored: DataFrame, now: DataFrame, dates: list[dt.date]) -> DataFrame:
    """The days of each series that a change of ``dates`` affects or that are compared with them.

    ``stored`` holds the days each series was seen on before the change, ``now`` those among ``dates`` after it.
    A day is ``reworked`` if its date changed or if the series' sighting before it was on a changed date. The
    other rows are the last sightings before a changed date.
    """
    changed = F.col("snapshot_date").isin(dates)
    gone = restrict_to_days(stored.filter(changed), now, keep=False)
    touched = now.withColumn("present", F.lit(True)).unionByName(gone.withColumn("present", F.lit(False)))
    # between two changed dates only the first and the last sighting of a series matter
    gap = F.size(F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d < F.col("snapshot_date")))
    ends = stored.filter(~changed).groupBy("name", "size", gap.alias("_gap")).agg(
        F.array_distinct(F.array(F.min("snapshot_date"), F.max("snapshot_date"))).alias("_ends"))
    others = ends.select("name", "size", F.explode("_ends").alias("snapshot_date"), F.lit(True).alias("present"))
    series = Window.partitionBy("name", "size").orderBy("snapshot_date")
    near = touched.unionByName(others).withColumn("_changed", changed).withColumns({
        "reworked": F.col("_changed") | F.coalesce(F.lag("_changed").over(series), F.lit(False)),
        "_before": F.coalesce(F.lead("_changed").over(series), F.lit(False)),
    })
    return near.filter(F.col("present") & (F.col("reworked") | F.col("_before"))).select(*DAY_KEYS, "reworked")


class SnapshotStore:
    """Bronze tables and their load register, updated one arrival at a time."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.warehouse = warehouse
        self._written: set[str] = set()
        self._known: dict[tuple[str, dt.date], dt.datetime] | None = None

    def _exists(self, table: str) -> bool:
        if table not in self._written and self.warehouse.exists(table):
            self._written.add(table)
        return table in self._written

    # -- register -----------------------------------------------------------------

    def register(self) -> DataFrame:
        if not self._exists(REGISTER):
            return self.spark.createDataFrame([], REGISTER_DDL)
        return self.warehouse.read(REGISTER, REGISTER_DDL)

    def _register_rows(self) -> dict[tuple[str, dt.date], dt.datetime]:
        # One row per table and calendar date, bounded by the length of the
        # history; read once and then kept in step with every write.
        if self._known is None:
            self._known = {(r["table_name"], r["snapshot_date"]): r["loaded_at"] for r in self.register().collect()}
        return self._known

    def bronze(self, entity: str) -> DataFrame:
        _, table, _ = ENTITIES[entity]
        if not self._exists(table):
            return self.spark.createDataFrame([], schemas.TABLES[table])
        return self.warehouse.read(table)

    def history(self) -> DataFrame:
        return hist.joined_by_short_ids(self.bronze("product"), self.bronze("variant"), self.bronze("stock"))

    # -- applying loads -------------------------------------------------------------

    def plan(self, entity: str, rows: DataFrame) -> dict[dt.date, tuple[dt.datetime, bool]]:
        """For each date in ``rows`` that changes bronze: its winning load and whether to merge."""
        incoming = rows.groupBy("snapshot_date").agg(F.max("loaded_at").alias("l")).collect()
        return self.plan_loads(entity, {r["snapshot_date"]: r["l"] for r in incoming})

    def plan_loads(self, entity: str, newest: dict[dt.date, dt.datetime]) -> dict[dt.date, tuple[dt.datetime, bool]]:
        """The same for rows of which the newest load of each date is known, without reading them."""
        known = self._register_rows()
        out = {}
        for day, load in newest.items():
            old = known.get((entity, day))
            if old is None or load > old:
                out[day] = (load, False)
            elif load == old:
                out[day] = (load, True)
        return out

    def apply(self, entity: str, rows: DataFrame, plan: dict | None = None) -> list[dt.date]:
        """Apply staged ``rows`` of one entity; return the dates whose bronze rows changed."""
        plan = self.plan(entity, rows) if plan is None else plan
        if not plan:
            return []
        transform, table, sort_by = ENTITIES[entity]
        winners = self.spark.createDataFrame(
            [(d, load) for d, (load, _) in plan.items()], "_load_date date, _last_load timestamp_ntz"
        )
        new_rows = bronze.rows_to_store(transform, rows, winners)
        merge_dates = [d for d, (_, merge) in plan.items() if merge]
        if merge_dates:
            stored = self.bronze(entity).filter(F.col("snapshot_date").isin(merge_dates))
            new_rows = new_rows.unionByName(stored).distinct().checkpoint()
        self.warehouse.append_snapshots(table, new_rows, sort_by=sort_by, read_back=False, divided=not merge_dates)
        self._written.add(table)
        self._update_register(entity, plan)
        return sorted(plan)

    def _update_register(self, entity: str, plan: dict) -> None:
        known = self._register_rows()
        for d, (load, _) in plan.items():
            known[(entity, d)] = load
        rows = [(t, d, load) for (t, d), load in sorted(known.items())]
        self.warehouse.replace(REGISTER, self.spark.createDataFrame(rows, REGISTER_DDL), REGISTER_DDL)
        self._written.add(REGISTER)

    def summary(self) -> DataFrame:
        """Per entity and date: bronze row count and the load that won."""
        parts = []
        for entity, (_, table, _) in ENTITIES.items():
            counts = self.bronze(entity).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
            reg = self.register().filter(F.col("table_name") == entity)
            parts.append(reg.join(counts, "snapshot_date", "left").select(
                "table_name", "snapshot_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "loaded_at"
            ))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class SeriesMaintainer:
    """Keeps a table derived from each series' consecutive observations current as loads arrive.

    ``derive`` turns history rows into the table's rows; each of these may depend
    on its own day and on the series' last earlier day with an ``observed`` row,
    and must leave out days without one.
    """

    def __init__(self, store: SnapshotStore, table: str, ddl: str, derive, observed: Column | None = None):
        self.store = store
        self.table = table
        self.ddl = ddl
        self.derive = derive
        self.observed = F.lit(True) if observed is None else observed

    def _read(self, table: str, ddl: str) -> DataFrame:
        if not self.store._exists(table):
            return self.store.spark.createDataFrame([], ddl)
        return self.store.warehouse.read_dates(table, ddl)

    def current(self) -> DataFrame:
        return self._read(self.table, self.ddl)

    def apply(self, arrivals: dict[str, DataFrame], plans: dict[str, dict] | None = None) -> list[dt.date]:
        """Apply staged rows of any entities and replace the dates whose derived rows change with them.

        ``arrivals`` maps an entity ('product', 'variant', 'stock') to its newly
        arrived staged rows, ``plans`` to what the store plans for them, if that is
        known already.  Returns the replaced dates.
        """
        if plans is None:
            plans = {e: self.store.plan(e, rows) for e, rows in arrivals.items()}
        for entity, rows in arrivals.items():
            self.store.apply(entity, rows, plans[entity])
        return self.rework({d for p in plans.values() for d in p})

    def load(self, entity: str, rows: DataFrame) -> None:
        """Apply staged rows of one entity and note the dates they change, for ``rework`` once the other entities are there.

        The note is stored before the rows, so that a run stopped in between leaves it to the next one.
        """
        plan = self.store.plan(entity, rows)
        if plan:
            self.note(self.noted() | set(plan))
            self.store.apply(entity, rows, plan)

    def noted(self) -> set[dt.date]:
        """Dates changed by ``load`` and not reworked since."""
        name = self.table + "_to_rework"
        return {r["snapshot_date"] for r in self.store.warehouse.read(name, DATES_DDL).collect()} if self.store._exists(name) else set()

    def note(self, dates: set[dt.date]) -> None:
        """Replace the noted dates."""
        self.store.warehouse.replace(self.table + "_to_rework", self.store.spark.createDataFrame([(d,) for d in dates], DATES_DDL), DATES_DDL)

    def rework(self, changed: set[dt.date]) -> list[dt.date]:
        """Replace the dates whose derived rows change with the bronze rows of the ``changed`` dates; return them."""
        dates = sorted(changed)
        if not dates:
            return []
        seen = self.table + "_days"
        # The changed dates are joined once: for the days seen on them, and for comparing their observations, which reads them in several branches.
        aside = Warehouse(self.store.spark, scratch_dir(self.store.spark, "observations"))
        rows = aside.replace("changed", self.store.history().filter(F.col("snapshot_date").isin(dates)).select(*sl.SERIES_COLUMNS))
        now = rows.filter(self.observed).select(*DAY_KEYS).distinct().checkpoint()
        days = days_to_rework(self._read(seen, DAY_DDL), now, dates).checkpoint()
        # one row per date of the history at most
        near = {r["snapshot_date"]: r["r"] for r in days.groupBy("snapshot_date").agg(F.max("reworked").alias("r")).collect()}
        later = [d for d, reworked in near.items() if reworked and d not in dates]
        reworked = days.filter("reworked")
        others = [d for d in near if d not in dates]
        if others:
            beside = restrict_to_days(self.store.history().filter(F.col("snapshot_date").isin(others)), days)
            rows = rows.unionByName(aside.replace("others", beside.select(*sl.SERIES_COLUMNS)))
        updated = restrict_to_days(self.derive(rows), reworked)
        if later:
            kept = restrict_to_days(self.current().filter(F.col("snapshot_date").isin(later)), reworked, keep=False)
            updated = updated.unionByName(kept).checkpoint()
        replaced = sorted(dates + later)
        self.store.warehouse.replace_dates(self.table, updated, replaced, self.ddl)
        # The days are stored last: a run stopped before this still finds what it has to rework when it is applied again.
        self.store.warehouse.replace_dates(seen, now, dates, DAY_DDL)
        return replaced


def sales_maintainer(store: SnapshotStore) -> SeriesMaintainer:
    """Inferred sales kept current under late and corrected loads."""
    return SeriesMaintainer(store, "sales", schemas.SALES, sl.inferred_sales)


def alerts_maintainer(store: SnapshotStore) -> SeriesMaintainer:
    """Availability alerts kept current under late and corrected loads."""
    ddl = "name string, size string, snapshot_date date, from_state string, to_state string"
    return SeriesMaintainer(store, "availability_alerts", ddl, av.availability_alerts, F.col("status").isNotNull())


def arrival_groups(staged: dict[str, DataFrame], days: int = 7) -> list[list[tuple[str, dt.datetime, list[dt.date]]]]:
    """Loads of the staged tables in ``loaded_at`` order, grouped by ``days``-long arrival windows.

    Returns, per window, the (entity, loaded_at, snapshot dates) of the loads that arrived in it.
    There is one load per table and run, so collecting them is cheap.
    """
    loads = []
    for entity, df in staged.items():
        found = df.groupBy("loaded_at").agg(F.collect_set("snapshot_date").alias("dates")).collect()
        loads += [(entity, r["loaded_at"], r["dates"]) for r in found]
    loads.sort(key=lambda x: (x[1], x[0]))
    groups: dict[int, list] = {}
    for load in loads:
        groups.setdefault(load[1].toordinal() // days, []).append(load)
    return [groups[k] for k in sorted(groups)]


def replay_sales(spark: SparkSession, staged: dict[str, DataFrame], warehouse: Warehouse, days: int = 7) -> DataFrame:
    """Apply the staged loads in arrival order, ``days`` of arrivals at a time, keeping sales current.

    After every group the stored sales equal inferred sales over all loads
    applied so far; the applied groups are logged in ``applied_loads``.
    """
    store = SnapshotStore(spark, warehouse)
    maintainer = sales_maintainer(store)
    log_ddl = "entity string, loaded_at timestamp_ntz"
    applied = []
    for group in arrival_groups(staged, days):
        arrivals, plans = {}, {}
        for entity in ENTITIES:
            loads = [(at, dates) for e, at, dates in group if e == entity]
            if loads:
                arrivals[entity] = staged[entity].filter(F.col("loaded_at").isin([wall_clock(at) for at, _ in loads]))
                # loads are in order, so that the last one of a date stays
                plans[entity] = store.plan_loads(entity, {d: at for at, dates in loads for d in dates})
        maintainer.apply(arrivals, plans)
        applied += [(entity, at) for entity, at, _ in group]
        warehouse.replace("applied_loads", spark.createDataFrame(applied, log_ddl), log_ddl)
    return maintainer.current()
