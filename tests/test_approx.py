"""Bounded-error summaries checked against exact values at sf0.01."""

import math

from pyspark.sql import functions as F

import oracle
from stockroom import jobs
from stockroom.operators import approx, history as hist


def test_distinct_keys_within_five_percent(spark, sf001):
    est = {r["snapshot_date"]: r["distinct_keys"] for r in jobs.approx_distinct_keys_per_day(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in oracle.duck(sf001, approx.EXACT_DISTINCT_KEYS_SQL)}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n, d


def test_price_quantile_ranks(spark, sf001):
    h = jobs.history_of(spark, sf001)
    prices = {}
    for r in h.filter(F.col("price").isNotNull()).select("category", "price").collect():
        prices.setdefault(r["category"], []).append(float(r["price"]))
    for r in approx.approx_price_quantiles_by_category(h).collect():
        values = sorted(prices[r["category"]])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(v < r[col] for v in values)
            hi = sum(v <= r[col] for v in values)
            assert r[col] in values
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r["category"], col)


def test_top_selling_names(spark, sf001):
    got = {r["name"]: r["units"] for r in jobs.approx_top_selling_names(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in oracle.duck(sf001, approx.TOP_SELLING_NAMES_SQL)}
    assert got == exact


def test_audit_sample_is_reproducible_and_stratified(spark, sf001):
    variants = jobs.bronze_tables(spark, sf001)[1]
    a = approx.stratified_audit_sample(variants, 0.05, 11)
    b = approx.stratified_audit_sample(variants.repartition(5), 0.05, 11)
    assert sorted(a.collect()) == sorted(b.collect())
    totals = {r["status"]: r["count"] for r in variants.groupBy("status").count().collect()}
    kept = {r["status"]: r["count"] for r in a.groupBy("status").count().collect()}
    for status, n in totals.items():
        k = kept.get(status, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1, status
