"""Streams of staged snapshot loads: bronze ingestion, running revenue and availability alerts.

Each entity's staged rows arrive as files in ``loaded_at`` order (late dates
included).  Every micro-batch is applied through :class:`SnapshotStore`, which
keeps one snapshot per date (a later load replaces it, a split load is merged),
so the final tables equal the batch loads whatever the arrival grouping.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import sales as sl
from stockroom.plans.incremental import ENTITIES, SeriesMaintainer, SnapshotStore, alerts_maintainer, sales_maintainer
from stockroom.sources.store import Warehouse
from stockroom.streaming.sources import run_available

STAGED_NAMES = {"product": "product_snap", "variant": "variant_snap", "stock": "stock_snap"}


def _run_entities(streams: dict[str, DataFrame], checkpoint_root: str, apply) -> None:
    for entity in ENTITIES:
        if entity in streams:
            run_available(
                streams[entity],
                lambda df, batch_id, e=entity: apply(e, df),
                os.path.join(checkpoint_root, entity),
            )


def _keep_current(streams: dict[str, DataFrame], checkpoint_root: str, maintainer: SeriesMaintainer, publish=None) -> None:
    """Load what has arrived of all entities, then rework the changed dates once and ``publish`` the result.

    A date's products say nothing of sales before its sizes and counts are there, so
    reworking it after each of the three would do the same work three times.
    """
    _run_entities(streams, checkpoint_root, maintainer.load)
    dates = maintainer.noted()
    if dates:
        maintainer.rework(dates)
        if publish:
            publish()
        maintainer.note(set())


def ingest_new_snapshots(
    spark: SparkSession, streams: dict[str, DataFrame], warehouse: Warehouse, checkpoint_root: str
) -> DataFrame:
    """Load arriving snapshot batches into bronze; return per table and date the rows and winning load."""
    store = SnapshotStore(spark, warehouse)
    _run_entities(streams, checkpoint_root, lambda e, df: store.apply(e, df))
    return store.summary()


def stream_running_revenue(
    spark: SparkSession, streams: dict[str, DataFrame], warehouse: Warehouse, checkpoint_root: str
) -> DataFrame:
    """Keep inferred sales and daily revenue by category current as snapshot loads stream in.

    A late or corrected load changes the sales of its own date and of the days that
    hold the next observations of its series; only these are computed and stored again.
    """
    maintainer = sales_maintainer(SnapshotStore(spark, warehouse))

    def publish():
        warehouse.replace("revenue_by_category_day", sl.revenue_by_category_day(maintainer.current()))

    _keep_current(streams, checkpoint_root, maintainer, publish)
    if not warehouse.exists("revenue_by_category_day"):
        publish()
    return warehouse.read("revenue_by_category_day")


def stream_availability_alerts(
    spark: SparkSession, streams: dict[str, DataFrame], warehouse: Warehouse, checkpoint_root: str
) -> DataFrame:
    """Alerts for product sizes turning unavailable or coming back, revised by late loads."""
    maintainer = alerts_maintainer(SnapshotStore(spark, warehouse))
    _keep_current(streams, checkpoint_root, maintainer)
    return maintainer.current()


# DuckDB oracle of the ingested state: per table and date, the rows of the
# latest load (repeats once) and that load's time.
INGEST_NEW_SNAPSHOTS_SQL = """
WITH loads AS (
  SELECT 'product' AS table_name, snapshot_date, max(loaded_at) AS loaded_at FROM product_snap GROUP BY snapshot_date
  UNION ALL SELECT 'variant', snapshot_date, max(loaded_at) FROM variant_snap GROUP BY snapshot_date
  UNION ALL SELECT 'stock', snapshot_date, max(loaded_at) FROM stock_snap GROUP BY snapshot_date
), kept AS (
  SELECT 'product' AS table_name, snapshot_date, loaded_at, count(*) AS n FROM (SELECT DISTINCT * FROM product_snap) GROUP BY 1, 2, 3
  UNION ALL SELECT 'variant', snapshot_date, loaded_at, count(*) FROM (SELECT DISTINCT * FROM variant_snap) GROUP BY 1, 2, 3
  UNION ALL SELECT 'stock', snapshot_date, loaded_at, count(*) FROM (SELECT DISTINCT * FROM stock_snap) GROUP BY 1, 2, 3
)
SELECT l.table_name, l.snapshot_date, CAST(k.n AS BIGINT) AS rows, l.loaded_at
FROM loads l JOIN kept k USING (table_name, snapshot_date, loaded_at)
"""
