"""Small cases for the text parsers and predicates."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.functions import parsing, status


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_price(spark):
    assert _one(spark, parsing.price("s"), "$12.50 USD") == Decimal("12.50")
    assert _one(spark, parsing.price("s", "decimal(10,0)"), "$12.50 USD") == Decimal(13)
    assert _one(spark, parsing.price("s"), "$1,200.00 USD") is None
    assert _one(spark, parsing.price("s"), "  $24.95 USD ") == Decimal("24.95")
    assert _one(spark, parsing.price("s"), None) is None


def test_size_label_parts(spark):
    cases = {
        'SMALL - H7" X W4"': ("SMALL", Decimal(7), Decimal(4)),
        'TINY - H5"': ("TINY", Decimal(5), None),
        "ONE SIZE": ("ONE SIZE", None, None),
        'BIG - W9"': ("BIG", None, None),
        'Small - H9.6"': ("Small", Decimal("9.6"), None),
    }
    for label, (size, h, w) in cases.items():
        row = spark.createDataFrame([(label,)], "s string").select(
            parsing.size_name("s").alias("size"), parsing.height("s").alias("h"), parsing.width("s").alias("w")
        ).first()
        assert (row["size"], row["h"], row["w"]) == (size, h, w), label


def test_format_size_label_truncates_and_round_trips(spark):
    df = spark.createDataFrame(
        [("SMALL", Decimal("7.9"), Decimal("4.5")), ("TINY", Decimal("5.2"), None), ("ONE SIZE", None, None), (None, Decimal(3), None)],
        "size string, h decimal(10,2), w decimal(10,2)",
    )
    out = df.select(parsing.format_size_label("size", "h", "w").alias("label")).collect()
    assert [r["label"] for r in out] == ['SMALL - H7" X W4"', 'TINY - H5"', "ONE SIZE", None]
    back = spark.createDataFrame([(r["label"],) for r in out[:3]], "s string").select(
        parsing.size_name("s").alias("size"), parsing.height("s").alias("h"), parsing.width("s").alias("w")
    ).collect()
    assert [(r["size"], r["h"], r["w"]) for r in back] == [
        ("SMALL", Decimal(7), Decimal(4)), ("TINY", Decimal(5), None), ("ONE SIZE", None, None)
    ]


def test_local_date(spark):
    ts = dt.datetime(2024, 1, 29, 3, 10)
    assert _one(spark, parsing.local_date("s"), ts, "s timestamp_ntz") == dt.date(2024, 1, 28)
    local = _one(spark, parsing.parse_local_clock("s"), "2024/02/14 11:09:28")
    assert local == dt.datetime(2024, 2, 14, 11, 9, 28)
    assert _one(spark, parsing.local_to_utc(F.col("s")), local, "s timestamp_ntz") == dt.datetime(2024, 2, 14, 16, 9, 28)
    assert _one(spark, parsing.parse_local_clock("s"), "not a time") is None


def test_capitalize_first(spark):
    assert _one(spark, parsing.capitalize_first("s"), "VERY BIG") == "Very big"


def test_in_stock(spark):
    df = spark.createDataFrame([("IN STOCK",), ("Back in stock soon",), ("Returning to stock next week",), (None,)], "s string")
    assert [r[0] for r in df.select(status.in_stock("s")).collect()] == [True, True, False, None]
    exact = spark.createDataFrame([("In Stock",), ("In stock",), (" In Stock ",)], "s string")
    assert [r[0] for r in exact.select(status.probe_wanted("s")).collect()] == [True, False, False]


def test_report_helpers(spark):
    from stockroom.operators import reports
    from stockroom.sources.sql import query_tables

    df = spark.createDataFrame([(dt.datetime(2024, 1, 29, 3, 10), None)], "product_ts timestamp_ntz, stock_count int")
    row = reports.fill_stock_count(reports.with_business_date(df)).first()
    assert (row["business_date"], row["stock_count"]) == (dt.date(2024, 1, 28), 0)
    out = reports.project_columns(df, {"stock_count": "Stock", "product_ts": "Seen"})
    assert out.columns == ["Stock", "Seen"]
    got = query_tables(spark, {"t": df}, "SELECT count(*) AS n FROM t WHERE product_ts < :cut", {"cut": dt.datetime(2024, 2, 1)})
    assert got.first()["n"] == 1
