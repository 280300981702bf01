"""Replaying loads in arrival order keeps sales equal to a full rebuild."""

import datetime as dt
import os
from decimal import Decimal

import oracle
from stockroom.operators.availability import availability_alerts
from stockroom.operators.sales import INFERRED_SALES_SQL, inferred_sales
from stockroom.plans import incremental
from stockroom.sources.staged import read_staged
from stockroom.sources.store import Warehouse


def test_replay_equals_full_rebuild(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    staged = {e: read_staged(spark, root, f"{e}_snap") for e in incremental.ENTITIES}
    got = incremental.replay_sales(spark, staged, Warehouse(spark, scratch), days=10).collect()
    oracle.assert_same_rows([tuple(r) for r in got], oracle.duck(root, INFERRED_SALES_SQL))
    applied = Warehouse(spark, scratch).read("applied_loads", "entity string, loaded_at timestamp_ntz").count()
    assert applied == sum(df.select("loaded_at").distinct().count() for df in staged.values())


def test_a_late_load_replaces_only_the_dates_it_changes(spark, scratch):
    """Made-up loads: a day is corrected late, so that one size disappears from it and another one's sale moves."""
    day, at = lambda n: dt.date(2024, 3, n), lambda n: dt.datetime(2024, 3, n, 9)
    def history(counts):
        rows = [(name, size, at(n), day(n), f"{name}{size}{n}", f"{name}{n}", count, Decimal(5), "Toys", status)
                for (name, size), days in counts.items() for n, (count, status) in days.items()]
        ddl = ("name string, size string, product_ts timestamp_ntz, snapshot_date date, variant_id string, product_id string, "
               "stock_count int, price decimal(10,0), category string, status string")
        return spark.createDataFrame(rows, ddl)

    class Store:
        """Holds the history in memory; each load names the dates that it changes."""
        def __init__(self):
            self.spark, self.warehouse, self.known = spark, Warehouse(spark, scratch), {}

        def _exists(self, table):
            return self.warehouse.exists(table)

        def plan(self, entity, load):
            return dict.fromkeys(load[1], (at(1), False))

        def apply(self, entity, load, plan):
            self.known = load[0]

        def history(self):
            return history(self.known)

    on, off, none = "In stock", "Out of stock", None
    first = {("Bear", "S"): {1: (9, on), 3: (7, on), 5: (6, on), 9: (0, off)}, ("Fox", None): {1: (4, on), 3: (4, none), 9: (1, off)}, ("Owl", "M"): {1: (8, on), 7: (2, on)}}
    late = {**first, ("Bear", "S"): {1: (9, on), 5: (6, on), 9: (0, off)}, ("Fox", None): {1: (4, on), 3: (2, none), 9: (1, off)}}
    newest = {k: {**v, 11: (0, off)} for k, v in late.items()}
    loads = [(first, [day(n) for n in (1, 3, 5, 7, 9)]), (late, [day(3)]), (newest, [day(11)]), (first, [day(3), day(11)])]
    for make, full in ((incremental.sales_maintainer, inferred_sales), (incremental.alerts_maintainer, availability_alerts)):
        store = Store()
        maintainer, replaced = make(store), []
        for load in loads:
            replaced.append([d.day for d in maintainer.apply({"product": load})])
            want = full(history(load[0]))
            assert sorted(map(str, maintainer.current().select(*want.columns).collect())) == sorted(map(str, want.collect()))
        assert replaced[0] == [1, 3, 5, 7, 9] and replaced[2] == [11]
        assert replaced[1] == ([3, 5, 9] if full is inferred_sales else [3, 5])


def test_observations_are_joined_once_before_they_are_compared(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    plans = []

    def derive(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return inferred_sales(rows)

    maintainer = incremental.sales_maintainer(incremental.SnapshotStore(spark, Warehouse(spark, scratch)))
    maintainer.derive = derive
    maintainer.apply({e: read_staged(spark, root, f"{e}_snap") for e in incremental.ENTITIES})
    assert len(plans) == 1 and "Join" not in plans[0]


def test_an_arrival_joins_its_dates_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    joined = []

    class Store(incremental.SnapshotStore):
        def history(self):
            joined.append(1)
            return super().history()

    maintainer = incremental.sales_maintainer(Store(spark, Warehouse(spark, scratch)))
    maintainer.apply({e: read_staged(spark, root, f"{e}_snap") for e in incremental.ENTITIES})
    assert len(joined) == 1


def test_replay_plans_loads_without_reading_their_rows_again(spark, data_dir, scratch, monkeypatch):
    staged = {e: read_staged(spark, os.path.join(data_dir, "sf0.001"), f"{e}_snap") for e in incremental.ENTITIES}
    asked = []
    monkeypatch.setattr(incremental.SeriesMaintainer, "apply", lambda self, arrivals, plans=None: asked.append((arrivals, plans)))
    monkeypatch.setattr(incremental.SeriesMaintainer, "current", lambda self: None)
    incremental.replay_sales(spark, staged, Warehouse(spark, scratch), days=30)
    store = incremental.SnapshotStore(spark, Warehouse(spark, scratch))
    assert len(asked) > 1
    for arrivals, plans in asked:
        assert plans == {e: store.plan(e, rows) for e, rows in arrivals.items()}
