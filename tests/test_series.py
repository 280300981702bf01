"""The split previous-row operator equals a plain window over whole series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockroom.operators.series import history_series_previous


def _rows(seed):
    # Made-up rows: one hot series holding a third of them, nulls in keys and ids.
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            name, size = "Hot Name", "BIG"
        else:
            name = rng.choice(["A", "B", "C", None])
            size = rng.choice(["S", "M", None])
        day = 1 + rng.randrange(20)
        vid = None if rng.random() < 0.1 else f"{rng.randrange(16**6):06x}-{i}"
        count = None if rng.random() < 0.2 else rng.randrange(50)
        rows.append((name, size, f"2024-01-{day:02d}", f"2024-01-{day:02d} 16:00:00", vid, f"p{i:05d}", count))
    return rows


@pytest.mark.parametrize("longest", [0, 500, 10_000])  # all series cut into groups, the hot one alone, none
def test_matches_plain_window(spark, longest):
    df = spark.createDataFrame(_rows(7), "name string, size string, d string, ts string, variant_id string, product_id string, stock_count int")
    df = df.select(
        "name", "size", F.to_date("d").alias("snapshot_date"), F.to_timestamp_ntz("ts").alias("product_ts"),
        "variant_id", "product_id", "stock_count",
    )
    split = history_series_previous(df, ["stock_count"], longest=longest)
    w = Window.partitionBy("name", "size").orderBy("snapshot_date", "product_ts", "variant_id", "product_id", "stock_count")
    plain = df.withColumns({"prev_stock_count": F.lag("stock_count").over(w), "has_prev": F.row_number().over(w) > 1})
    cols = ["product_id", "prev_stock_count", "has_prev"]
    assert sorted(split.select(cols).collect()) == sorted(plain.select(cols).collect())
