"""The hand-worked history: exact expected rows worked out by reading, not by running."""

import datetime as dt
from decimal import Decimal

from fixtures import DATES, bronze_frames

from stockroom.operators import availability as av
from stockroom.operators import history as hist
from stockroom.operators import sales as sl

AS_OF = dt.date(2024, 1, 2)


def _history(spark, dates=DATES):
    return hist.inventory_history(*bronze_frames(spark, dates))


def test_history_unavailable_and_comparison_sizes(spark):
    h = _history(spark)
    assert h.count() == 21
    assert av.unavailable(h).count() == 5
    assert av.compare_snapshots(h, AS_OF, 3).count() == 6


def test_inferred_sales(spark):
    rows = sl.inferred_sales(_history(spark)).collect()
    got = sorted((r["name"], r["size"], r["snapshot_date"], r["units_sold"], r["revenue"]) for r in rows)
    assert got == sorted([
        ("Ash Bear", "SMALL", dt.date(2023, 12, 31), 3, Decimal(39)),
        ("Ash Bear", "SMALL", dt.date(2024, 1, 2), 2, Decimal(26)),
        ("Ash Bear", "LARGE", dt.date(2024, 1, 1), 5, Decimal(200)),
        ("Dune Fox", "SMALL", dt.date(2024, 1, 1), 3, Decimal(75)),
        ("Dune Fox", "SMALL", dt.date(2024, 1, 2), 6, Decimal(150)),
    ])


def test_monthly_rollups(spark):
    s = sl.inferred_sales(_history(spark))
    by_cat = {(r["category"], r["year"], r["month"]): (r["total_units"], r["total_revenue"])
              for r in sl.revenue_by_category_month(s).collect()}
    assert by_cat == {
        ("Bears", 2023, 12): (3, Decimal(39)),
        ("Bears", 2024, 1): (7, Decimal(226)),
        ("Woodland", 2024, 1): (9, Decimal(225)),
    }
    by_size = {(r["size"], r["year"], r["month"]): (r["total_units"], r["total_revenue"])
               for r in sl.revenue_by_size_month(s).collect()}
    assert by_size == {
        ("SMALL", 2023, 12): (3, Decimal(39)),
        ("SMALL", 2024, 1): (11, Decimal(251)),
        ("LARGE", 2024, 1): (5, Decimal(200)),
    }


def _names(df):
    return sorted((r["name"], r["size"]) for r in df.collect())


def test_availability_changes(spark):
    h = _history(spark)
    assert _names(av.restocked(h, AS_OF)) == [("Bay Crab", "SMALL")]
    assert _names(av.sold_out(h, AS_OF)) == [("Ash Bear", "LARGE"), ("Dune Fox", "SMALL")]
    assert _names(av.new_arrivals(h, AS_OF)) == [("Cove Eel", "ONE SIZE")]


def test_missing_baseline_makes_everything_new(spark):
    h = _history(spark, DATES[1:])
    assert av.restocked(h, AS_OF).count() == 0
    assert av.sold_out(h, AS_OF).count() == 0
    assert _names(av.new_arrivals(h, AS_OF)) == [("Ash Bear", "SMALL"), ("Bay Crab", "SMALL"), ("Cove Eel", "ONE SIZE")]


def test_nearest_baseline_bridges_the_gap(spark):
    h = _history(spark, DATES[1:])
    rows = av.compare_with_nearest_baseline(h, AS_OF, 1).collect()
    assert {r["baseline_date"] for r in rows} == {dt.date(2024, 1, 1)}


def test_stockout_episodes(spark):
    rows = av.stockout_episodes(_history(spark)).collect()
    got = sorted((r["name"], r["size"], r["start_date"], r["end_date"], r["days_out"], r["restocked"]) for r in rows)
    assert got == sorted([
        ("Ash Bear", "LARGE", dt.date(2024, 1, 1), dt.date(2024, 1, 2), 2, False),
        ("Bay Crab", "SMALL", dt.date(2023, 12, 30), dt.date(2023, 12, 31), 2, True),
        ("Dune Fox", "SMALL", dt.date(2024, 1, 2), dt.date(2024, 1, 2), 1, False),
    ])


def test_empty_history_gives_typed_empty_results(spark):
    empty = _history(spark).limit(0)
    for df in (av.compare_snapshots(empty), av.restocked(empty), av.availability_changes(empty),
               av.compare_with_nearest_baseline(empty)):
        assert df.count() == 0
        assert "void" not in df.schema.simpleString()
