"""The daily run adds the collected run to the earlier snapshots and refreshes everything."""

import datetime as dt
import os

import oracle
from stockroom.operators import bronze
from stockroom.plans import daily


def test_dates_with_linked_counts_are_not_held_back(spark):
    day, other = dt.date(2024, 2, 14), dt.date(2024, 2, 15)
    variants = spark.createDataFrame([(day, "v1"), (day, "v2"), (other, "v3")], "snapshot_date date, variant_id string")
    stock = spark.createDataFrame([(day, "v1"), (other, "elsewhere")], "snapshot_date date, variant_id string")
    assert daily.dates_without_counts(variants, stock) == [other]
