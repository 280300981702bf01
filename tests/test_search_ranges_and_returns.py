"""Name search, date ranges, return times, linked runs and rollbacks against plain versions."""

import datetime as dt
import os
import re
import unicodedata
from collections import defaultdict

import oracle

from stockroom import jobs
from stockroom.operators import approx, listings
from stockroom.operators.history import INVENTORY_HISTORY_SQL
from stockroom.sources.store import Warehouse


def plain_pieces(text):
    text = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c) != "Mn")
    text = f" {' '.join(text.split())} "
    return {text[i : i + 3] for i in range(len(text) - 2)}


def test_date_ranges_stay_within_their_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = oracle.duck(root, f"SELECT category, name, size, price, snapshot_date FROM ({INVENTORY_HISTORY_SQL})")
    ranges = [(dt.date(2024, 1, 3), dt.date(2024, 1, 9)), (dt.date(2023, 1, 1), dt.date(2025, 1, 1)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    got = jobs.date_range_summaries(spark, root, [*ranges, ranges[0]]).collect()
    groups = defaultdict(list)
    for first, last in ranges:
        for category, name, size, price, day in rows:
            if first <= day <= last:
                groups[first, last, category].append((name, size, price))
    assert len(got) == len(groups)
    for r in got:
        found = groups[r.first_date, r.last_date, r.category]
        exact, prices = len({x[:2] for x in found}), sorted(float(x[2]) for x in found if x[2] is not None)
        assert abs(r.distinct_keys - exact) <= 0.05 * exact
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i for i, p in enumerate(prices, 1) if p == value]
            assert ranks and min(abs(i - share * len(prices)) for i in (*ranks, *[share * len(prices)] * (ranks[0] <= share * len(prices) <= ranks[-1]))) <= 0.02 * len(prices) + 1
    default = approx.month_and_whole_ranges(spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 3, 1),)], "snapshot_date date")).collect()
    assert sorted(map(tuple, default)) == [(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 1, 5), dt.date(2024, 3, 1)), (dt.date(2024, 3, 1), dt.date(2024, 3, 31))]


def test_return_times_of_open_and_ended_stock_outs(spark):
    """Five made-up stock-outs of one category: back after 2, 2 and 4 days, and two still open after 3 and 0 days."""
    day = lambda n: dt.date(2024, 1, n)
    out, back = "Out of stock", "In Stock"
    rows = [("a", day(1), out), ("a", day(3), back), ("b", day(2), out), ("b", day(3), None), ("b", day(4), back), ("b", day(5), out), ("b", day(9), back),
            ("c", day(2), out), ("c", day(5), out), ("d", day(4), back), ("d", day(9), out)]
    history = spark.createDataFrame([(n, None, d, s, "Bears") for n, d, s in rows], "name string, size string, snapshot_date date, status string, category string")
    got = sorted(tuple(r) for r in listings.return_time_curves(history).collect())
    assert [(*r[:5], round(r[5], 12)) for r in got] == [("Bears", out, 0, 5, 0, 1.0), ("Bears", out, 2, 4, 2, 0.5), ("Bears", out, 4, 1, 1, 0.0)]


def test_dashboard_is_written_with_labels(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    listed = jobs.publish_dashboard(spark, root).collect()
    store = Warehouse.for_input(spark, root)
    catalog = spark.read.parquet(store._stored_path("dashboard_catalog"))
    assert catalog.columns == [r.label for r in listed if r.report == "catalog"] and catalog.count() == jobs.catalog_search(spark, root).count()
    assert len({r.report for r in listed}) == 8 and not re.search("_", "".join(r.label for r in listed))
