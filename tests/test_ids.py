"""Ids are moved in a short form that stands for each of them exactly."""

from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.functions.ids import pack_ids, unpack_ids
from stockroom.operators import approx, sales

# Made-up ids: a number as written by a run, others that only look like it, and plain texts.
NUMBER = "352012ed-ba45-1bcb-4bd8-f82f40bcc3eb"
IDS = [NUMBER, NUMBER.upper(), NUMBER + "\n", NUMBER.replace("-", ""), NUMBER[:-1] + "g", "00000000-0000-0000-0000-000000000000", "", "a", "Ä😀", "sixteen letters.", None]


def test_every_id_comes_back(spark):
    df = spark.createDataFrame([(i,) for i in IDS], "variant_id string")
    short = pack_ids(df)
    assert {r[0] for r in unpack_ids(short).collect()} == set(IDS)
    assert short.distinct().count() == len(IDS)
    assert short.filter(F.length("variant_id") == 16).count() == 2


def test_history_joins_move_short_ids(spark, sf001):
    plan = jobs.history_of(spark, sf001, columns=sales.SERIES_COLUMNS)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join" in line and "_id#" in line]
    scans = [line for line in plan.split("\n") if "unhex" in line and "Project" in line]
    assert len(joins) == 2 and len(scans) == 3


def test_top_selling_names_compute_the_sales_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("a", 98), ("b", 1), (None, 1)], "name string, units_sold int")
    found = approx.top_selling_names(rows.mapInArrow(counted, rows.schema), 0.5).collect()
    assert [tuple(r) for r in found] == [("a", 98.0)]
    assert read.value == 3
