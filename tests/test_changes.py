"""Snapshot comparisons against a plain reading of the stored history, row by row."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from stockroom import jobs


@pytest.fixture(scope="module")
def history(spark, sf001):
    return jobs.inventory_history(spark, sf001).collect()


def _in_stock(status):
    return status is not None and "in stock" in status.lower()


def _pairs(history, baseline_day):
    """(current row, baseline status) for the newest day; None where name and size have no baseline row."""
    newest = max(r.snapshot_date for r in history)
    before = defaultdict(list)
    for r in history:
        if r.snapshot_date == baseline_day(newest):
            before[r.name, r["size"]].append(r.status)
    for r in history:
        if r.snapshot_date == newest:
            known = before.get((r.name, r["size"])) if r.name is not None and r["size"] is not None else None
            for status in known or [None]:
                yield r, status


def _change(row, before):
    if _in_stock(row.status):
        return "new" if before is None else None if _in_stock(before) else "restocked"
    return "sold_out" if row.status is not None and _in_stock(before) else None


def _seen(rows):
    return Counter((r.name, r["size"], r.status_now, r.status_before, r.price) for r in rows)


def test_comparison_and_its_parts(spark, sf001, history):
    pairs = list(_pairs(history, lambda newest: newest - dt.timedelta(days=3)))
    expected = Counter((r.name, r["size"], r.status, b, r.price) for r, b in pairs)
    assert _seen(jobs.compare_snapshots(spark, sf001).collect()) == expected
    for job, change in ((jobs.restocked, "restocked"), (jobs.sold_out, "sold_out"), (jobs.new_arrivals, "new")):
        expected = Counter((r.name, r["size"], r.status, b, r.price) for r, b in pairs if _change(r, b) == change)
        assert _seen(job(spark, sf001).collect()) == expected
    labelled = Counter((r.change, r.name, r["size"]) for r in jobs.availability_changes(spark, sf001).collect())
    assert labelled == Counter((_change(r, b), r.name, r["size"]) for r, b in pairs if _change(r, b))


def test_nearest_baseline(spark, sf001, history):
    days = {r.snapshot_date for r in history}
    nearest = lambda newest: max(d for d in days if d <= newest - dt.timedelta(days=3))
    expected = Counter((r.name, r["size"], r.status, b, r.price) for r, b in _pairs(history, nearest))
    assert _seen(jobs.compare_with_nearest_baseline(spark, sf001).collect()) == expected


def test_refresh_counts_what_each_job_returns(spark, sf001):
    rows = {r.table_name: r.rows for r in jobs.refresh_warehouse(spark, sf001).collect()}
    for table, job in (
        ("bronze_variant", jobs.load_bronze_variant), ("history", jobs.inventory_history), ("sales", jobs.inferred_sales),
        ("restocked", jobs.restocked), ("sold_out", jobs.sold_out), ("new_arrivals", jobs.new_arrivals),
        ("revenue_by_size_day", jobs.revenue_by_size_day),
    ):
        assert rows[table] == job(spark, sf001).count(), table
