"""Cart probe attempts resolved into stock counts while attempts stream in.

The per-variant state is kept by Spark's streaming aggregation in update mode.
Every aggregate is insensitive to repeated or reordered attempt rows: the
lowest successful attempt's count (``min_by``), whether any attempt succeeded
(``max``), the set of attempt numbers seen (``collect_set``) and the
first probe time (``min``), so no separate de-duplication state is needed.
Each micro-batch's updated rows are stored under their batch id (rewritten
whole on a replay); the current value of a variant is its row of the latest
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import html
from stockroom.functions.parsing import local_date
from stockroom.operators.extract import FAILED_PROBE_COUNT, MAX_ATTEMPTS, run_scoped_id
from stockroom.sources.store import Warehouse
from stockroom.streaming.sources import run_available

UPDATES = "probe_updates"


def probe_state(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per-variant aggregate state over a stream (or table) of cart probe attempts."""
    count_text = html.first_text("html", "span", "cart-count")
    ok = F.col("html").isNotNull() & count_text.rlike(r"^[0-9]+$") & count_text.try_cast("int").isNotNull()
    usable = ok & (F.col("attempt") >= 1) & (F.col("attempt") <= max_attempts)
    rows = attempts.select(
        "variant_id", "attempt", "probed_at",
        F.when(usable, count_text.try_cast("int")).alias("_count"),
        F.when(usable, F.col("attempt")).alias("_ok_attempt"),
    )
    return rows.groupBy("variant_id").agg(
        F.min_by("_count", "_ok_attempt").alias("first_count"),
        F.max(F.col("_ok_attempt").isNotNull()).alias("ok"),
        F.collect_set("attempt").alias("attempt_numbers"),
        F.min("probed_at").alias("first_probe"),
    )


def resolve_state(state: DataFrame, fallback: int = FAILED_PROBE_COUNT) -> DataFrame:
    """Stock counts from aggregate state: the first success, else ``fallback`` and a failure flag."""
    snapshot_date = local_date("first_probe")
    return state.select(
        "variant_id",
        run_scoped_id(snapshot_date, F.col("variant_id")).alias("stock_id"),
        F.when(F.col("ok"), F.col("first_count")).otherwise(F.lit(fallback)).cast("int").alias("stock_count"),
        (~F.coalesce(F.col("ok"), F.lit(False))).alias("probe_failed"),
        F.size("attempt_numbers").alias("attempts"),
        snapshot_date.alias("snapshot_date"),
    )


def stream_stock_probes(
    spark: SparkSession, attempts: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataFrame:
    """Run the probe stream over everything available; return the current stock counts."""
    path = warehouse.path(UPDATES)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    run_available(probe_state(attempts), store, checkpoint, output_mode="update")
    if not warehouse.exists(UPDATES):
        return resolve_state(spark.createDataFrame([], "variant_id string, first_count int, ok boolean, attempt_numbers array<int>, first_probe timestamp_ntz"))
    updates = spark.read.parquet(path)
    latest = updates.groupBy("variant_id").agg(
        F.max_by(F.struct("first_count", "ok", "attempt_numbers", "first_probe"), "batch_id").alias("s")
    )
    return resolve_state(latest.select("variant_id", "s.*"))
