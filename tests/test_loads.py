"""Bronze loads: latest load per date wins, repeats count once, reloads replace one date."""

import datetime as dt

from stockroom import schemas
from stockroom.operators import bronze
from stockroom.plans.incremental import SnapshotStore
from stockroom.sources.store import Warehouse


def _stock(spark, rows):
    return spark.createDataFrame(rows, schemas.STAGED["stock_snap"])


D1, D2 = dt.date(2024, 1, 27), dt.date(2024, 1, 28)
L1, L2, L3 = (dt.datetime(2024, 1, d, 20) for d in (27, 28, 30))
ROWS = [
    ("s1", "v1", 5, D1, L1), ("s1", "v1", 5, D1, L1),
    ("s2", "v2", 9, D2, L2), ("s3", "v3", None, D2, L2),
    ("s4", "v2", 7, D2, L3), ("s5", "v3", 0, D2, L3),
]


def test_latest_load_and_repeats(spark):
    got = sorted(tuple(r) for r in bronze.bronze_stock(_stock(spark, ROWS)).collect())
    assert got == [("s1", "v1", 5, D1), ("s4", "v2", 7, D2), ("s5", "v3", 0, D2)]


def test_order_and_double_load_do_not_matter(spark):
    a = sorted(tuple(r) for r in bronze.bronze_stock(_stock(spark, ROWS)).collect())
    b = sorted(tuple(r) for r in bronze.bronze_stock(_stock(spark, list(reversed(ROWS)) + ROWS)).collect())
    assert a == b


def test_store_replaces_only_reloaded_dates(spark, scratch):
    store = SnapshotStore(spark, Warehouse(spark, scratch))
    store.apply("stock", _stock(spark, ROWS[:4]))
    store.apply("stock", _stock(spark, ROWS[4:]))
    store.apply("stock", _stock(spark, ROWS[2:4]))  # an older load arriving late is ignored
    got = sorted(tuple(r) for r in store.bronze("stock").select("stock_id", "variant_id", "stock_count", "snapshot_date").collect())
    assert got == [("s1", "v1", 5, D1), ("s4", "v2", 7, D2), ("s5", "v3", 0, D2)]
    # A load split over two arrivals is merged, not replaced.
    store.apply("stock", _stock(spark, [("s6", "v6", 1, D1, L1)]))
    assert store.bronze("stock").filter("snapshot_date = date'2024-01-27'").count() == 2


def test_known_loads_give_the_same_rows_in_one_scan(spark, scratch):
    """Made-up rows: a date loaded twice, an exact repeat, and null ids, names, dates and load times."""
    day, at = dt.date(2024, 3, 1), lambda hour: dt.datetime(2024, 3, 1, hour)
    rows = [(i, name, None, None, None, None, 1, d, load) for i, name, d, load in [
        ("a", "old", day, at(8)), ("a", "new", day, at(9)), ("a", "new", day, at(9)), (None, "new", day, at(9)), ("b", None, day, at(9)),
        ("c", "x", None, at(9)), ("d", "x", day, None), ("e", "x", dt.date(2024, 3, 2), at(7))]]
    spark.createDataFrame(rows, schemas.STAGED["product_snap"]).write.parquet(f"{scratch}/staged")
    staged = spark.read.parquet(f"{scratch}/staged")
    last = spark.createDataFrame([(day, at(9)), (dt.date(2024, 3, 2), at(7))], "_load_date date, _last_load timestamp_ntz")
    known = bronze.rows_to_store(bronze.bronze_product, staged, last)
    assert known._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    looked_up = bronze.rows_to_store(bronze.bronze_product, staged).collect()
    assert len(looked_up) == 4 and sorted(map(str, known.collect())) == sorted(map(str, looked_up))
