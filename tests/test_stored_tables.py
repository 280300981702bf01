"""Stored tables survive failed writes, and jobs accept tables without rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockroom import jobs, schemas
from stockroom.plans.incremental import SnapshotStore
from stockroom.sources.staged import read_staged
from stockroom.sources.store import Warehouse, area_name

STAGED = ("product_snap", "variant_snap", "stock_snap")


def test_failed_write_keeps_the_last_complete_copy(spark, scratch):
    store = Warehouse(spark, scratch)
    for last in (3, 5, 4):
        store.replace("numbers", spark.range(last), "id bigint")
        with pytest.raises(Exception, match="stopped on purpose"):
            store.replace("numbers", spark.range(9).select(F.raise_error(F.lit("stopped on purpose")).cast("bigint").alias("id")), "id bigint")
        assert store.read("numbers", "id bigint").count() == last


def test_table_may_be_replaced_by_a_change_of_itself(spark, scratch):
    store = Warehouse(spark, scratch)
    table = store.replace("numbers", spark.range(3), "id bigint")
    table = store.replace("numbers", table.union(spark.range(3, 5)), "id bigint")
    assert sorted(r["id"] for r in table.collect()) == [0, 1, 2, 3, 4]


def test_results_stay_readable_while_their_table_is_replaced(spark, scratch):
    store = Warehouse(spark, scratch)
    held = store.replace("numbers", spark.range(3), "id bigint")
    for last in (4, 5, 6):
        store.replace("numbers", spark.range(last), "id bigint")
    assert held.count() == 3 and store.read("numbers", "id bigint").count() == 6


def test_area_of_a_storage_address_ignores_the_working_folder(monkeypatch, tmp_path):
    before = area_name("hdfs://store/shop/")
    monkeypatch.chdir(tmp_path)
    assert area_name("hdfs://store/shop") == before


def test_jobs_over_empty_tables_return_no_rows(spark, data_dir, scratch):
    for name in STAGED:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (jobs.snapshot_on_date, jobs.snapshot_preview, jobs.snapshot_as_of, jobs.snapshot_changes, jobs.days_of_cover,
                jobs.returning_options, jobs.returning_variants, jobs.revenue_on_day, jobs.sellout_risk_score, jobs.demand_forecast,
                jobs.export_daily_csv, jobs.ad_hoc_sql, jobs.relistings, jobs.return_time_curves, jobs.demand_shifts, jobs.sales_by_listing,
                jobs.revenue_restatements, jobs.misspelled_name_search, jobs.date_range_summaries, jobs.stream_published_snapshots):
        assert job(spark, scratch).count() == 0, job.__name__
    for job in (jobs.refresh_warehouse, jobs.rollback_warehouse):
        assert [tuple(r)[1:] for r in job(spark, scratch).collect()] == [(0,) * (1 if job is jobs.refresh_warehouse else 4)] * 13
    assert {(r.rows, r.filled) for r in jobs.publish_dashboard(spark, scratch).collect()} == {(0, 0)}


def test_loads_are_complete_after_a_stop_while_registering_them(spark, data_dir, scratch):
    rows = read_staged(spark, f"{data_dir}/sf0.001", "product_snap")
    dates = [r["snapshot_date"] for r in rows.select("snapshot_date").distinct().orderBy("snapshot_date").limit(4).collect()]
    first, second = rows.filter(F.col("snapshot_date").isin(dates[:2])), rows.filter(F.col("snapshot_date").isin(dates[2:]))
    SnapshotStore(spark, Warehouse(spark, scratch)).apply("product", first)

    class Stopped(Warehouse):
        def replace(self, name, df, ddl=None):
            stop = F.raise_error(F.lit("stopped on purpose")).cast("date")
            return super().replace(name, df.withColumn("snapshot_date", stop), ddl)

    with pytest.raises(Exception, match="stopped on purpose"):
        SnapshotStore(spark, Stopped(spark, scratch)).apply("product", second)
    restarted = SnapshotStore(spark, Warehouse(spark, scratch))
    restarted.apply("product", second)
    registered = restarted.summary().filter("table_name = 'product' and rows > 0").collect()
    assert sorted(r["snapshot_date"] for r in registered) == dates


def test_history_is_computed_once_to_store_it(spark, scratch):
    """Made-up rows: an exact repeat, and null names, sizes and ids."""
    columns = schemas.column_names(schemas.HISTORY)
    made = [("a", "Bear", "S", 1), ("a", "Bear", "S", 1), ("b", "Bear", None, 2), (None, None, None, 2)]
    rows = [tuple({"product_id": i, "name": n, "size": s, "snapshot_date": dt.date(2024, 3, d)}.get(c) for c in columns) for i, n, s, d in made]
    computed = spark.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(count), schemas.struct_of(schemas.HISTORY))
    stored = Warehouse(spark, scratch).replace("history", df)
    assert computed.value == len(rows)
    assert sorted(map(str, map(tuple, stored.collect()))) == sorted(map(str, rows))
