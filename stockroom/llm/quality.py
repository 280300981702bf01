"""Quality rules whose limits follow the data of each language and source.

Fixed limits reject whole sources that merely look different. Here each
measure's upper limit is taken from quantile sketches kept per language and
source. Sketches merge, so a group with few rows borrows the merged sketch of
its language, and that of all rows beyond it. A document fails when a measure
lies far above what is usual in its group, by more than chance explains in a
text of its length.

The measures are shares that differ from text to text in ordinary writing too:
punctuation marks and capitals among the characters, and words that stand
among the few words before them. They are compared by their square roots, as
the root of a share varies by chance alike, whether the share is small or large.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import per_text, row_hash, slices, split_words, stored, text_bytes, word_codes

#: Characters that are counted as symbols.
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Measures with an adaptive upper limit: the count, and the count that it is a share of.
MEASURES = {"marks": ("n_marks", "word_chars"), "capitals": ("n_capitals", "word_chars"), "echoes": ("n_echoes", "n_words")}

#: A word is an echo if it equals one of this many words before it.
ECHO_SPAN = 4


def repeated_words(codes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Per text, the words that lie in a window of ``window`` words found at least twice in that text."""
    n = len(codes)
    if n < window:
        return np.zeros(len(offsets) - 1, np.int64)
    value = np.random.default_rng(7).integers(1, 2**63, int(codes.max()) + 1, np.uint64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    each = value[codes]
    key = np.zeros(n - window + 1, np.uint64)
    for step in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + each[step : n - window + 1 + step]
    key ^= text[: len(key)] * np.uint64(0xC2B2AE3D27D4EB4F)
    starts = np.flatnonzero(np.arange(len(key)) + window <= ends[: len(key)])
    order = starts[np.argsort(key[starts])]
    same = key[order][1:] == key[order][:-1]
    found = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, found, 1)
    np.add.at(edge, found + window, -1)
    return per_text((np.cumsum(edge)[:-1] > 0).astype(np.int64), offsets)


def echoes(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the words that equal one of the ``ECHO_SPAN`` words before them."""
    place = np.arange(len(codes)) - np.repeat(offsets[:-1], np.diff(offsets))
    found = np.zeros(len(codes), bool)
    for back in range(1, ECHO_SPAN + 1):
        found[back:] |= (codes[back:] == codes[:-back]) & (place[back:] >= back)
    return per_text(found.astype(np.int64), offsets)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    codes, lines = word_codes(lists.flatten())
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[filled]
    distinct = np.unique(text * (len(lines) + 1) + codes[filled]) // (len(lines) + 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def text_counts(texts: pa.Array) -> dict[str, pa.Array]:
    """The counts of each text, by name."""
    symbol, mark, capital = np.zeros((3, 256), np.uint8)
    symbol[list(SYMBOLS)] = 1
    mark[list(string.punctuation.encode())] = 1
    capital[list(string.ascii_uppercase.encode())] = 1
    words, offsets = split_words(texts)
    codes, _ = word_codes(words)
    data, ends = text_bytes(texts)
    columns = {
        "n_words": np.diff(offsets),
        "word_chars": per_text(pc.utf8_length(words).to_numpy(zero_copy_only=False), offsets),
        "n_symbols": per_text(symbol[data], ends),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeated_words(codes, offsets, 8),
        "n_marks": per_text(mark[data], ends),
        "n_capitals": per_text(capital[data], ends),
        "n_echoes": echoes(codes, offsets),
    }
    return {name: pa.array(values, pa.int64()) for name, values in columns.items()}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rest = {c: batch.column(c) for c in batch.schema.names if c != "text"}
        yield pa.RecordBatch.from_pydict(rest | text_counts(batch.column("text")))


ALL_COUNTS = ", ".join(f"{c} long" for c in (*COUNTS, "n_marks", "n_capitals", "n_echoes"))


def counts_of(text: str) -> Column:
    """The counts of a text column as one struct column."""
    def run(texts: pa.Array) -> pa.Array:
        parts = [text_counts(part.column(0)) for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")]
        joined = {name: pa.concat_arrays([part[name] for part in parts]) for name in parts[0]} if parts else text_counts(texts)
        return pa.StructArray.from_arrays(list(joined.values()), list(joined))
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Spark would count once more for a filter on the counts if it took the function to be repeatable
    return F.arrow_udf(run, f"struct<{ALL_COUNTS.replace(' long', ': long')}>").asNondeterministic()(text)


def measures(docs: DataFrame) -> DataFrame:
    """Counts of each text: doc_id, row hash, lang, source, the five counts, n_marks, n_capitals and n_echoes. Null text: all 0."""
    kept = docs.select("doc_id", row_hash().alias("row"), "text", "lang", "source")
    ids = docs.schema["doc_id"].dataType.simpleString()
    return kept.mapInArrow(_measure, f"doc_id {ids}, row long, lang string, source string, {ALL_COUNTS}")


def _shares(counts: DataFrame) -> DataFrame:
    return counts.withColumns({m: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1))) for m, (part, whole) in MEASURES.items()})


def limits(shares: DataFrame, least_rows: int, spread: float, least_share: float) -> DataFrame:
    """Upper limit of each measure per language and source, from merged quantile sketches.

    The limit lies ``spread`` standard deviations above the median, as the lower half of the rows implies them: junk
    lies high, and would raise the upper quantiles and with them its own limit. Shares up to ``least_share`` always
    pass, as they say little where most texts have none. A group of fewer than ``least_rows`` rows takes the sketch of
    its language, and a small language that of all rows. Where most texts of a source are alike, they are its norm.
    """
    base = shares.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    base = stored(base, "quality-sketches")
    merged = lambda keys, tag: base.groupBy(*keys).agg(
        F.sum("rows").alias(f"{tag}_rows"), *(F.kll_merge_agg_double(m).alias(f"{tag}_{m}") for m in MEASURES))
    by_lang = merged(["lang"], "lang").withColumnRenamed("lang", "of_lang")
    joined = base.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(merged([], "all")))

    def limit(measure: str) -> Column:
        sketch = F.when(F.col("rows") >= least_rows, F.col(measure)).when(
            F.col("lang_rows") >= least_rows, F.col(f"lang_{measure}")).otherwise(F.col(f"all_{measure}"))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        # a quartile of a normal distribution is 0.674 standard deviations from its median
        return F.greatest(at(0.5) + spread / 0.674 * (at(0.5) - at(0.25)), F.lit(least_share**0.5))

    return joined.select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *(limit(m).alias(f"max_{m}") for m in MEASURES))


def with_verdicts(shares: DataFrame, bounds: DataFrame, least_words: int, most_repeated: int) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with their shares."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    # three standard errors of the root of a share of so many characters or words
    chance = lambda whole: 1.5 / F.sqrt(F.greatest(F.col(whole), F.lit(1)))
    unusual = reduce(lambda a, b: a | b, (F.col(m) - chance(whole) > F.col(f"max_{m}") for m, (_, whole) in MEASURES.items()))
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    return shares.join(bounds, same, "left").withColumns({"base_failed": failed, "kept": ~failed & ~F.coalesce(unusual, F.lit(False))})


def judge(
    docs: DataFrame, least_rows: int = 200, spread: float = 6.0, least_share: float = 0.05, least_words: int = 20, most_repeated: int = 30,
) -> DataFrame:
    """One row per document: doc_id, row hash, its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` percent of them in repeated windows of
    eight words. ``kept``: the base rules pass and no measure exceeds the limit of the document's language and source (see ``limits``).

    Null text counts as empty and fails. Null languages and sources are groups of their own. Repeated rows are
    judged alike, further columns are ignored, and an empty table gives no rows.
    """
    shares = _shares(stored(measures(docs), "quality-counts"))
    judged = with_verdicts(shares, limits(shares, least_rows, spread, least_share), least_words, most_repeated)
    return judged.select("doc_id", "row", *COUNTS, "base_failed", "kept")


def good_documents(
    docs: DataFrame, least_rows: int = 200, spread: float = 6.0, least_share: float = 0.05, least_words: int = 20, most_repeated: int = 30,
) -> DataFrame:
    """The documents that pass, with all their columns.

    Texts are counted once for the limits and once more for the verdicts, so that no text is ever shuffled.
    """
    bounds = stored(limits(_shares(measures(docs)), least_rows, spread, least_share), "quality-limits")
    counted = docs.select(F.struct("*").alias("_doc"), "lang", "source", counts_of("text").alias("_counts"))
    shares = _shares(counted.select("_doc", "lang", "source", "_counts.*"))
    return with_verdicts(shares, bounds, least_words, most_repeated).where("kept").select("_doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of the folder's ``documents`` table."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).drop("row")
