"""Search choices, lifecycles and ad hoc queries against a plain reading of the stored rows."""

from collections import defaultdict

from stockroom import jobs


def test_search_choices(spark, sf001):
    expected = defaultdict(list)
    for r in jobs.catalog_search(spark, sf001).collect():
        for choice in {(c, s) for c in (r.category, None) for s in (r.status, None)}:
            expected[choice].append(r.price)
    got = {(r.category, r.status): (r.matches, r.min_price, r.max_price) for r in jobs.search_choices(spark, sf001).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in expected.items()}


def test_lifecycle_and_ad_hoc_sql(spark, sf001):
    history, units = defaultdict(list), defaultdict(int)
    for r in jobs.ad_hoc_sql(spark, sf001, "SELECT name, size, snapshot_date, status FROM history").collect():
        history[r.name, r["size"]].append(r)
    for r in jobs.ad_hoc_sql(spark, sf001, "SELECT name, size, units_sold FROM sales").collect():
        units[r.name, r["size"]] += r.units_sold
    expected = {}
    for key, rows in history.items():
        days = defaultdict(list)
        for r in rows:
            days[r.snapshot_date].append(r.status)
        out = [d for d, s in days.items() if any(x is not None for x in s) and not any("in stock" in (x or "").lower() for x in s)]
        expected[key] = (min(days), min(out, default=None), max(days), units[key])
    got = {(r.name, r["size"]): tuple(r)[2:] for r in jobs.variant_lifecycle(spark, sf001).collect()}
    assert got == expected
