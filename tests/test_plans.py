"""Plan shape: date filters reach the scans, the core path stays in the JVM."""

import re

from stockroom import jobs
from stockroom.operators import history as hist, reports
from stockroom.sources.store import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_snapshot_prunes_stored_partitions(spark, sf001):
    jobs.load_bronze_product(spark, sf001)
    jobs.load_bronze_variant(spark, sf001)
    jobs.load_bronze_stock(spark, sf001)
    wh = Warehouse.for_input(spark, sf001)
    h = hist.inventory_history(wh.read("bronze_product"), wh.read("bronze_variant"), wh.read("bronze_stock"))
    scans = [line for line in _plan(reports.catalog_search(h)).split("\n") if "FileScan" in line]
    assert len(scans) >= 3
    for line in scans:
        filters = re.search(r"PartitionFilters: \[([^\]]*)\]", line).group(1)
        assert "= 2024-02-13" in filters, line


def test_staged_scans_get_the_date_filter(spark, sf001):
    scans = [line for line in _plan(jobs.latest_snapshot(spark, sf001)).split("\n") if "FileScan" in line]
    assert len(scans) == 6
    for line in scans:
        assert "2024-02-13" in line.split("DataFilters:")[1].split("Format:")[0], line


def test_no_python_evaluation_in_core_queries(spark, sf001):
    for name in ("inferred_sales", "restocked", "catalog_search", "collect_products", "collect_variants", "collect_stock_counts"):
        df = getattr(jobs, name)(spark, sf001) if name not in ("inferred_sales", "restocked") else None
        df = df if df is not None else (jobs.sales_of(spark, sf001) if name == "inferred_sales" else jobs.availability_changes(spark, sf001))
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_stored_history_comparison_reads_two_dates(spark, sf001):
    from stockroom.operators import availability as av

    jobs.inventory_history(spark, sf001)
    h = Warehouse.for_input(spark, sf001).read("history")
    scans = [line for line in _plan(av.restocked(h)).split("\n") if "FileScan" in line]
    assert len(scans) == 2
    filters = [re.search(r"PartitionFilters: \[([^\]]*)\]", line).group(1) for line in scans]
    found = {d for f in filters for d in re.findall(r"= (\d{4}-\d{2}-\d{2})\)", f)}
    assert found == {"2024-02-10", "2024-02-13"}


def test_latest_loads_do_not_shuffle_staged_rows_by_date(spark, sf001):
    from stockroom.operators.bronze import latest_load
    from stockroom.sources.staged import read_staged

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = _plan(latest_load(read_staged(spark, sf001, "variant_snap")))
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_quality_report_reads_each_table_once_per_id(spark, sf001):
    scans = [line for line in _plan(jobs.snapshot_quality_report(spark, sf001)).split("\n") if "FileScan" in line]
    # products by name and id, variants by both ids, counts by one; each with its latest loads
    assert len(scans) == 10


def test_rows_that_differ_in_unread_columns_stay_apart(spark):
    from stockroom.operators.bronze import distinct_rows

    # Made-up rows: an exact repeat, and two that differ only in which column is null.
    rows = [("a", "2024-01-01", "x", None), ("a", "2024-01-01", "x", None), ("a", "2024-01-01", None, "x")]
    df = spark.createDataFrame(rows, "id string, snapshot_date string, link string, image string")
    kept = distinct_rows(df, "id", ["id", "snapshot_date"]).collect()
    assert [tuple(r) for r in kept] == [("a", "2024-01-01")] * 2


def test_bronze_rows_are_moved_once_on_their_way_to_storage(spark, sf001):
    for entity, key in (("product", "product_id"), ("variant", "variant_id"), ("stock", "variant_id")):
        plan = _plan(jobs.bronze_to_store(spark, sf001, entity).sortWithinPartitions("snapshot_date", key))
        exchanges = re.findall(r"Exchange (\w+)partitioning\(([^)]*)\)", plan)
        # the latest load of each date is looked up apart, in one row per date
        assert [kind for kind, by in exchanges if key in by] == ["range"], plan
