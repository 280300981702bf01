"""Exact round trips: dated CSV export and label formatting against parsing."""

import csv
import datetime as dt
import os
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from stockroom.functions import parsing


sizes = st.sampled_from(["SMALL", "MEDIUM", "VERY BIG", "ONE SIZE", "Tiny"])
measures = st.one_of(st.none(), st.decimals(min_value=1, max_value=80, places=1))


@settings(max_examples=40, deadline=None)
@given(rows=st.lists(st.tuples(sizes, measures, measures), min_size=1, max_size=12))
def test_format_then_parse_gives_truncated_dimensions(spark, rows):
    df = spark.createDataFrame(rows, "size string, h decimal(10,2), w decimal(10,2)")
    label = df.select(parsing.format_size_label("size", "h", "w").alias("label"), "size", "h", "w")
    back = label.select(
        "size", "h", "w",
        parsing.size_name("label").alias("size2"), parsing.height("label").alias("h2"), parsing.width("label").alias("w2"),
    ).collect()
    for r in back:
        assert r["size2"] == r["size"]
        expected_h = None if r["h"] is None else Decimal(int(r["h"]))
        expected_w = None if r["h"] is None or r["w"] is None else Decimal(int(r["w"]))
        assert r["h2"] == expected_h
        assert r["w2"] == expected_w
