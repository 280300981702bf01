"""Bounded-error summaries: distinct counts, price quantiles, heavy sellers, audit samples.

Each one is a single grouped aggregate whose state per group is a fixed-size
sketch (HyperLogLog++ or a quantile summary), so a hot group costs no more
memory than any other and partial aggregation happens map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.bronze import BRONZE_CTES
from stockroom.operators.sales import SALES_CTES

# Relative standard deviation of the distinct-count sketch: 1%, so the promised
# 5% bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_keys_per_day(variant: DataFrame) -> DataFrame:
    """Estimated distinct (name, size) pairs listed per snapshot date (nulls are values)."""
    key = F.struct(F.col("name"), F.col("size"))
    return variant.groupBy("snapshot_date").agg(
        F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("distinct_keys")
    )


def approx_price_quantiles_by_category(history: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per category over all history."""
    q = F.percentile_approx(F.col("price").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    per = history.filter(F.col("price").isNotNull()).groupBy("category").agg(q.alias("_q"))
    return per.select(
        "category",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_selling_names(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Names holding at least ``share`` of all inferred units, with their unit totals.

    Units are summed per name with map-side partial aggregation, which is exact
    and as cheap as a sketch here. These sums, one row per name, are checkpointed,
    so that the sales are computed once; the grand total comes from them and is
    broadcast back.
    """
    per_name = sales.groupBy("name").agg(F.sum("units_sold").alias("units")).checkpoint()
    total = per_name.agg(F.sum("units").alias("_all"))
    j = per_name.filter(F.col("name").isNotNull()).crossJoin(F.broadcast(total))
    return j.filter(F.col("units") >= F.lit(share) * F.col("_all")).select(
        "name", F.col("units").cast("double").alias("units")
    )


def stratified_audit_sample(variant: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each bronze variant row independently with probability ``fraction``.

    The draw is a hash of the row's id, date and the seed, so the same seed and
    input always give the same rows whatever the partitioning; every status is
    sampled at the same rate, hence stratified in expectation.
    """
    h = F.xxhash64(F.col("variant_id"), F.col("snapshot_date"), F.lit(seed))
    u = (F.abs(h % F.lit(1 << 40)) / F.lit(float(1 << 40)))
    return variant.filter(u < F.lit(fraction)).select(
        "variant_id", "product_id", "name", "size", "price", "status", "snapshot_date"
    )


# DuckDB statements giving the exact values the estimates must approach.
EXACT_DISTINCT_KEYS_SQL = BRONZE_CTES + """
SELECT snapshot_date, CAST(count(DISTINCT (name, size)) AS DOUBLE) AS distinct_keys FROM bronze_variant GROUP BY snapshot_date
"""

TOP_SELLING_NAMES_SQL = SALES_CTES + """, t AS (SELECT sum(units_sold) AS u FROM sales)
SELECT name, CAST(sum(units_sold) AS DOUBLE) AS units FROM sales WHERE name IS NOT NULL
GROUP BY name HAVING sum(units_sold) >= 0.01 * (SELECT u FROM t)
"""


# ----------------------------------------------------------------------------- stored daily summaries

# Distinct-count sketches of 2^14 registers err by 0.8 %; quantile sketches of this size by about 0.3 % of the rank.
SKETCH_REGISTERS = 14
SKETCH_ITEMS = 1000
DAILY_SUMMARY = "snapshot_date date, category string, keys binary, prices binary"


def daily_summaries(history: DataFrame) -> DataFrame:
    """One small row per snapshot date and category: sketches of its product sizes and of its prices."""
    # each part is marked as present, so that a null differs from every text
    part = lambda c: F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
    return history.groupBy("snapshot_date", "category").agg(
        F.hll_sketch_agg(F.concat(part("name"), part("size")), SKETCH_REGISTERS).alias("keys"),
        F.kll_sketch_agg_double(F.col("price").cast("double"), SKETCH_ITEMS).alias("prices"))


def month_and_whole_ranges(summaries: DataFrame) -> DataFrame:
    """Every calendar month with a snapshot, and the span of all snapshots, as first_date and last_date."""
    day = F.col("snapshot_date")
    months = summaries.select(F.trunc(day, "month").alias("first_date"), F.last_day(day).alias("last_date"))
    whole = summaries.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date")).where("first_date is not null")
    return months.union(whole).distinct()


def date_range_summaries(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct product sizes and typical prices per category and date range, from the daily summaries alone."""
    of_range = summaries.join(F.broadcast(ranges.distinct()), F.col("snapshot_date").between(F.col("first_date"), F.col("last_date")))
    merged = of_range.groupBy("first_date", "last_date", "category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("keys")).cast("double").alias("distinct_keys"), F.kll_merge_agg_double("prices").alias("prices"))
    at = lambda q: F.when(F.kll_sketch_get_n_double("prices") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(q)))
    return merged.select("first_date", "last_date", "category", "distinct_keys", at(0.5).alias("p50"), at(0.9).alias("p90"))
