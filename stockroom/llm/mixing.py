"""Mix sources to target weights, with a limit on how often a source may repeat.

Each source is due its weight's share of the mix, but at most ``max_epochs`` times
its own size; what a limited source cannot give is shared among the others by
weight, until no source is above its limit. Documents then repeat whole as often
as their source's target allows, and in an order fixed by a seed they are taken
once more until the target is reached, the last one in part.

All of it is DataFrame operations. Only small rows are shuffled: the decision for a
document follows from its id and one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.text import SPACE, stored

#: A source's documents are put in order in cells of about this many rows, so a large source is spread over many tasks.
CELL_ROWS = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def turn(seed: int) -> Column:
    """Place of a document in its source's seeded order: a number from 0 to 1."""
    return F.xxhash64("doc_id", F.lit(seed)) / F.lit(2.0**64) + 0.5


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to rows of source, source_size and weight.

    ``budget`` is the mix's size as a share of all sizes. The sources that reach their limit are those whose limit is
    low for their weight, so one ordered pass finds the state in which clamping and sharing anew would end. If all
    limits together are below the budget, every source is at its limit.
    """
    cap, level = F.col("source_size") * max_epochs, F.col("source_size") * max_epochs / F.col("weight")
    all_rows = Window.partitionBy()
    filling = all_rows.orderBy("level", F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(all_rows) * budget
    ordered = sources.withColumn("level", level).select(
        "*", cap.alias("cap"), total.alias("total"),
        (F.coalesce(F.sum(cap).over(before), F.lit(0.0)) + F.col("level") * F.sum("weight").over(onward) <= total).alias("full"))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(all_rows), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_rows)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", left * F.col("weight") / open_weight))
    return ordered.select(*sources.columns, target.alias("target"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, in order of their names' code points and null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, max_epochs: float = 2.0, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and one row per source that decides for each of them.

    A decision holds the source's size and target, how often it is taken ``whole``, and ``cut``: documents whose turn
    comes before it are taken once more, and the one at it by the part ``share``.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), turn(seed).alias("turn")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = water_fill(repeating_weights(sources, weights), budget, max_epochs)
    # rounded first, so that what remains after whole repetitions is less than the source
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    targets = stored(targets.withColumn("whole", whole).withColumns({
        "rest": words - F.col("whole") * F.col("source_size"),
        "cells": F.ceil(F.col("rows") / CELL_ROWS)}), "mix-targets")

    of = targets.select(F.col("source").alias("of_source"), "rest", "cells")
    placed = sizes.where("size > 0").join(of, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("cell", F.floor(F.col("turn") * F.col("cells")))
    cells = placed.groupBy("of_source", "rest", "cell").agg(F.sum("size").alias("words"))
    so_far = lambda order: Window.partitionBy("of_source").orderBy(order)
    cells = cells.withColumn("before", F.sum("words").over(so_far("cell")) - F.col("words"))
    edge = cells.where("rest >= before and rest < before + words").select(
        F.col("of_source").alias("edge_source"), F.col("cell").alias("edge_cell"), "before")
    inside = placed.join(edge, F.col("of_source").eqNullSafe(F.col("edge_source")) & (F.col("cell") == F.col("edge_cell")))
    inside = inside.groupBy("of_source", "rest", "before", "turn").agg(F.sum("size").alias("words"))
    inside = inside.withColumn("before", F.col("before") + F.sum("words").over(so_far("turn")) - F.col("words"))
    cuts = inside.where("rest >= before and rest < before + words").select(
        F.col("of_source").alias("cut_source"), F.col("turn").alias("cut"), ((F.col("rest") - F.col("before")) / F.col("words")).alias("share"))
    decisions = targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("of_source"), "source_size", "target", "whole", "cut", "share")
    return sizes, stored(decisions, "mix-decisions")


def with_decisions(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Add to every row the decision for its source, as one column ``_mix``, so that no other column's name can clash."""
    return rows.join(decisions.select(F.struct("*").alias("_mix")), F.col("source").eqNullSafe(F.col("_mix.of_source")))


def taken(size: Column, place: Column) -> Column:
    """Words the mix takes of a document, repeats counted, by the decision beside it."""
    cut = F.col("_mix.cut")
    more = F.when(place < cut, size).when(place == cut, F.round(size * F.col("_mix.share"))).otherwise(0)
    return (F.col("_mix.whole") * size + more).cast("long")


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its first so many words."""
    lead = F.when(text.rlike(f"^[{SPACE}]"), 1).otherwise(0)
    rest = F.element_at(F.split(text, f"[{SPACE}]+", (words + lead + 1).cast("int")), -1)
    return F.regexp_replace(F.left(text, F.length(text) - F.length(rest)), f"[{SPACE}]+$", "")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, max_epochs: float = 2.0, seed: int = 11) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it, the last time perhaps in part.

    All columns are kept; ``n_chars``, where there is one, follows the text. Documents without a word hold nothing to
    take and are left out. Null sources are one source. Rows with equal ids have equal turns and are treated alike.
    """
    _, decisions = plan_mix(docs, weights, budget, max_epochs, seed)
    size = word_count(F.col("text"))
    rows = with_decisions(docs.withColumns({"_size": size, "_turn": turn(seed)}), decisions)
    rows = rows.withColumn("_taken", taken(F.col("_size"), F.col("_turn"))).where("_taken > 0")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))))
    words = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    text = F.when(words >= F.col("_size"), F.col("text")).otherwise(first_words(F.col("text"), words))
    rows = rows.withColumn("text", text)
    return rows.select(*[F.length("text").cast(t).alias(c) if c == "n_chars" else F.col(c) for c, t in docs.dtypes])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: sources weigh 3, 1, 2 in turn, share 150 % of all words, and repeat twice at most."""
    sizes, decisions = plan_mix(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source"))
    return with_decisions(sizes, decisions).select(
        "doc_id", "size", "_mix.source_size", "_mix.target", taken(F.col("size"), F.col("turn")).alias("taken"))
