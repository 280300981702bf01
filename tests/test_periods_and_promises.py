"""Catalogue periods, kept promises of return, and sales between runs, against plain walks over the history."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockroom import jobs, schemas
from stockroom.operators import availability, history as hist, sales

DAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd rows"])
def folder(request, data_dir):
    path = os.path.join(data_dir, "sf0.001" if request.param == "sf0.001" else "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd rows beside the test tables")
    return path


@pytest.fixture(scope="module")
def rows(spark, folder):
    return jobs.history_of(spark, folder).collect()


def history(spark, listed):
    """History rows from (name, day, status, stock count, variant id), made up for the test."""
    made = [
        {"name": n, "size": "BIG", "snapshot_date": DAY + dt.timedelta(days=d), "status": s, "stock_count": c,
         "variant_id": v, "product_id": "p", "product_ts": dt.datetime(2024, 1, 1) + dt.timedelta(days=d)}
        for n, d, s, c, v in listed
    ]
    return spark.createDataFrame([{f: r.get(f) for f in schemas.column_names(schemas.HISTORY)} for r in made], schemas.HISTORY)


def test_periods_give_the_catalogue_back(spark, folder, rows):
    values = schemas.column_names(schemas.CATALOG_PERIODS)[:9]
    listed = Counter((*[r[c] for c in values], r.snapshot_date) for r in rows)
    dates = sorted({r.snapshot_date for r in rows})
    periods, again = jobs.catalog_periods(spark, folder).collect(), Counter()
    for p in periods:
        for date in dates[dates.index(p.valid_from): dates.index(p.valid_to) + 1]:
            again[(*p[:9], date)] += p.copies
        assert p.is_current == (p.valid_to == dates[-1])
    assert again == listed
    ends = {(*p[:9], p.copies, p.valid_to) for p in periods}
    starts = {(*p[:9], p.copies, dates[dates.index(p.valid_from) - 1]) for p in periods if p.valid_from != dates[0]}
    assert not ends & starts  # no period could be longer


def test_promises_equal_a_plain_walk(spark, folder, rows):
    days = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r.status is not None:
            days[r.name, r.size][r.snapshot_date].add(r.status)
    made, delays = Counter(), defaultdict(list)
    for by_date in days.values():
        open_promises = {}
        for date, statuses in sorted(by_date.items()):
            if any("in stock" in s.lower() for s in statuses):
                for status, since in open_promises.items():
                    delays[status].append((date - since).days)
                open_promises = {}
                continue
            for status in statuses - {"Out of stock"} - set(open_promises):
                open_promises[status] = date
                made[status] += 1
    got = {r.status: r for r in jobs.return_promise_delays(spark, folder).collect()}
    assert {s: r.promises for s, r in got.items()} == made
    for status, row in got.items():
        kept = delays[status]
        assert (row.kept, row.max_delay) == (len(kept), max(kept, default=None))
        assert row.mean_delay == (pytest.approx(sum(kept) / len(kept)) if kept else None)


def test_readings_uncover_sales_that_a_restock_hides(spark):
    listed = history(spark, [("Bear", 0, "In Stock", 5, "v0"), ("Bear", 1, "In Stock", 8, "v1"), ("Bear", 2, "Out of stock", None, "v2"),
                             ("Hare", 0, "In Stock", 999, "w0"), ("Hare", 1, "In Stock", 990, "w1")])
    at = dt.datetime(2024, 1, 1, 18)
    read = [("v0", at, 1), ("v0", at, 1), ("v0", at + dt.timedelta(hours=1), None), ("v0", at + dt.timedelta(hours=2), 10),
            ("v2", at + dt.timedelta(days=2), 7), (None, at, 3), ("gone", at, 3)]
    readings = spark.createDataFrame(read, schemas.STAGED["stock_readings"])
    got = {(r.name, (r.snapshot_date - DAY).days): r[3:] for r in sales.sales_net_of_restocks(listed, readings).collect()}
    # 5, 1, 10, 8: four and two sold, nine restocked; then all eight sold
    assert got == {("Bear", 1): (6, 9, False), ("Bear", 2): (8, 0, False), ("Hare", 1): (9, 0, True)}


def test_net_sales_equal_a_plain_walk_and_never_fall_below_inferred_sales(spark, folder, rows):
    read = defaultdict(dict)
    for r in jobs.staged(spark, folder, "stock_readings").collect():
        if r.stock_count is not None:
            read[r.variant_id][r.read_at] = r.stock_count
    series = defaultdict(list)
    for r in rows:
        series[r.name, r.size].append(r)
    first = lambda value: (value is not None, value)
    want = defaultdict(lambda: [0, 0, False])
    for key, listed in series.items():
        listed.sort(key=lambda r: [first(r[c]) for c in ("snapshot_date", "product_ts", "variant_id", "product_id", "stock_count")])
        for a, b in zip(listed, listed[1:]):
            counts = [a.stock_count or 0, *[c for _, c in sorted(read[a.variant_id].items())], b.stock_count or 0]
            total = want[(*key, b.snapshot_date)]
            total[0] += sum(max(x - y, 0) for x, y in zip(counts, counts[1:]))
            total[1] += sum(max(y - x, 0) for x, y in zip(counts, counts[1:]))
            total[2] |= 999 in counts
    got = {tuple(r[:3]): list(r[3:]) for r in jobs.sales_net_of_restocks(spark, folder).collect()}
    assert got == {k: v for k, v in want.items() if v[0] > 0}
    inferred = jobs.sales_of(spark, folder).groupBy("name", "size", "snapshot_date").agg(F.sum("units_sold")).collect()
    assert all(got[tuple(r[:3])][0] >= r[3] for r in inferred)


def test_empty_history_gives_no_rows(spark):
    none = history(spark, [])
    readings = spark.createDataFrame([], schemas.STAGED["stock_readings"])
    for result in (hist.catalog_periods(none), availability.return_promise_delays(none), sales.sales_net_of_restocks(none, readings)):
        assert result.collect() == []
