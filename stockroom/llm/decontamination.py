"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: lower-case words in which numbers, capitalised words and units
behind numbers are typed placeholders. A capitalised word may be a name or begin a
sentence, so it is compared both as a placeholder and as the word it is; what stands
before it makes no difference. Windows of a few template words are hash-joined: all windows of the benchmark against every window-th window of the
documents, which still meets every shared run of twice the window's length. Shorter
questions are one window each, joined with the windows of that length at every word.
A window of slots alone, as in a series of numbers, is joined by its values. Each
hit lines a document up with a question; the two are then compared word by word. In
scripts without spaces each character is a word, and two of them weigh as much as one.
A re-parameterised question fills equal slots with equal values, so the filling is
checked as well. A short question that many documents hold is everyday language.

All of it is DataFrame operations, and only hashes and hits are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import row_hash, stored, without

#: Characters that mark a word as a number, a name or a unit.
NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l s sec min h hr hrs hours hour minutes minute seconds second days day weeks week "
    "months month years year meters metres meter metre kilometers kilometres miles mile feet foot inches inch grams gram kilograms pounds "
    "pound ounces ounce liters litres liter litre gallons gallon dollars dollar cents cent euros euro usd eur gbp percent degrees degree kmh mph"
).split()

#: Characters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: Words in a window.
WINDOW = 5


def marked_words(text: Column) -> Column:
    """Lower-case words without punctuation; numbers, names and units carry their mark in front of their value."""
    text = F.coalesce(text, F.lit(""))
    text = F.regexp_replace(text, f"[{NUMBER}{NAME}{UNIT}]", " ")
    text = F.regexp_replace(text, UNSPACED, " $0 ")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}\p{N}])(?=\p{Lu}\p{Ll})", NAME)
    text = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", f" {NUMBER}$0 ")
    text = F.lower(text)
    text = F.regexp_replace(text, f"({NUMBER}[^ ]+ +){NAME}?(?=(?:{'|'.join(UNITS)})\\b)", f"$1{UNIT}")
    text = F.regexp_replace(text, rf"(?:[^\p{{L}}\p{{N}}{NUMBER}{NAME}{UNIT}.,:/]|(?<![0-9])[.,:/]|[.,:/](?![0-9]))+", " ")
    return F.filter(F.split(text, " +"), lambda w: w != "")


def kind(word: Column, names: Column) -> Column:
    """The mark of a slot, or else the word. Where ``names`` is false, capitalised words count as the words they are."""
    named = word.startswith(NAME)
    return F.when(named & ~names, F.substring(word, 2, 1_000_000)).when(word < F.lit("\u0004"), F.left(word, F.lit(1))).otherwise(word)


def value(word: Column) -> Column:
    """A marked word without its mark."""
    return F.when(word < F.lit("\u0004"), F.substring(word, 2, 1_000_000)).otherwise(word)


def templates(rows: DataFrame) -> DataFrame:
    """Adds the two templates of ``words``: ``named`` with slots for capitalised words, and ``plain`` without."""
    form = lambda names: F.transform("words", lambda w: kind(w, F.lit(names)))
    return rows.withColumns({"named": form(True), "plain": form(False)})


def window_hashes(template: Column, words: Column, step: int, window: int) -> Column:
    """Hash of the template window at every ``step``-th word, in order; of its words where it has slots only."""
    last = F.size(template) - window + 1
    at = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step))).otherwise(F.array().cast("array<int>"))
    # most windows begin with a word, which settles it
    slots_only = lambda i: (F.get(template, i - 1) < F.lit("\u0004")) & (F.array_max(F.slice(template, i, window)) < F.lit("\u0004"))
    return F.transform(at, lambda i: F.when(slots_only(i), F.xxhash64(F.slice(words, i, window))).otherwise(F.xxhash64(F.slice(template, i, window))))


def windows(rows: DataFrame, step: int, window: int = WINDOW) -> DataFrame:
    """The different hashes of both templates at every ``step``-th word: the other columns, ``at`` in steps, and ``hash``."""
    keys = [c for c in rows.columns if c not in ("words", "named", "plain")]
    form = lambda template: window_hashes(F.col(template), F.col("words"), step, window).alias(template)
    both = rows.select(*keys, F.posexplode(F.arrays_zip(form("named"), form("plain"))).alias("at", "both"))
    return both.select(*keys, "at", F.explode(F.array_distinct(F.array("both.named", "both.plain"))).alias("hash"))


def short_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places in documents with the whole template of a short item: row, item_id, item_row, length and shift."""
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    found = [windows(docs, 1, n).withColumnRenamed("at", "shift").join(
        windows(items.where(F.col("length") == n), 1, n).drop("at"), "hash") for n in lengths]
    return reduce(DataFrame.unionByName, found) if found else docs.select("row", F.lit(0).alias("shift")).crossJoin(items.where("false"))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_run: int = 12, usual_texts: int = 10, usual_share: float = 0.001) -> DataFrame:
    """Pairs of documents and benchmark items that share a template: doc_id, row hash, item_id, ``run``, ``start``, ``verbatim``.

    A pair counts when the two agree on ``least_run`` template words in a row, or on the whole of a shorter item, and slots
    that are equal in the item are equal in the document. Where slots were changed, at least half of the agreement must be
    words rather than slots. ``run`` is the longest agreement in words and ``start`` the document's word where the item
    begins; ``verbatim`` tells that no slot was changed. Items of fewer than nine words must keep their names, and count only if no more than
    ``usual_texts`` different texts hold them, or the part ``usual_share`` of all documents. Null and empty texts match
    nothing. Repeated rows give one pair. Further columns are ignored.
    """
    # split() is evaluated once: each step works on a column of its own
    words = lambda rows, key: rows.select(F.col(key), F.xxhash64(key, "text").alias("row"), marked_words(F.col("text")).alias("words"))
    items = stored(words(benchmark, "item_id").where(F.size("words") > 0).dropDuplicates(["item_id", "row"]), "benchmark-templates")
    cut = templates(items.select("item_id", F.col("row").alias("item_row"), F.size("words").alias("length"), "words"))
    is_short = F.col("length") < 2 * WINDOW - 1
    wanted = stored(windows(cut.where(~is_short), 1).withColumnRenamed("at", "item_at"), "benchmark-windows")
    templated = templates(words(docs, "doc_id").drop("doc_id"))
    hits = windows(templated, WINDOW).withColumnRenamed("at", "block").join(wanted, "hash").withColumn("shift", F.col("block") * WINDOW - F.col("item_at"))
    columns = ["row", "item_id", "item_row", "length", "shift"]
    hits = stored(hits.select(columns).unionByName(short_hits(templated, cut.where(is_short)).select(columns)).distinct(), "benchmark-hits")

    found = words(docs.join(hits.select(F.col("row").alias("hit_row")).distinct(), row_hash() == F.col("hit_row"), "left_semi"), "doc_id")
    # of the document only what lies beside the item goes on
    first, item_first = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    beside = F.slice("words", first + 1, F.greatest(F.col("length") - item_first, F.lit(0)))
    pairs = hits.join(found.distinct(), "row").select("doc_id", *columns, beside.alias("beside"), F.xxhash64("words").alias("text"))
    pairs = pairs.where(F.size("beside") > 0).join(items.select(F.col("row").alias("item_row"), F.col("words").alias("item_words")), "item_row")
    pairs = pairs.withColumn("both", F.arrays_zip(
        F.col("beside").alias("doc"), F.slice("item_words", item_first + 1, F.size("beside")).alias("item")))
    pairs = pairs.withColumn("names", F.explode(F.array(F.lit(True), F.lit(False))))
    zero = F.struct(*(F.lit(0).alias(c) for c in ("at", "run", "best", "end")))

    def longer(so_far: Column, pair: Column) -> Column:
        same = (value(pair.doc) == value(pair["item"])) | (kind(pair.doc, F.col("names")) == kind(pair["item"], F.col("names")))
        run = F.when(same, so_far.run + 1).otherwise(0)
        better = run > so_far.best
        return F.struct((so_far["at"] + 1).alias("at"), run.alias("run"), F.when(better, run).otherwise(so_far.best).alias("best"),
                        F.when(better, so_far["at"] + 1).otherwise(so_far.end).alias("end"))

    pairs = pairs.withColumn("longest", F.aggregate("both", zero, longer))
    pairs = pairs.withColumn("agreed", F.slice("both", F.col("longest.end") - F.col("longest.best") + 1, F.col("longest.best")))
    slots = F.filter("agreed", lambda p: p["item"] < F.lit("\u0004"))
    pairs = pairs.withColumn("slots", F.array_distinct(F.transform(slots, lambda p: F.struct(value(p.doc).alias("doc"), value(p["item"]).alias("item")))))
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda p: p["item"])))
    # an unchanged capitalised word is as good as any other word
    fixed = F.size(F.filter("agreed", lambda p: (p["item"] >= F.lit("\u0004")) | (p["item"].startswith(NAME) & (value(p.doc) == value(p["item"])))))
    verbatim = ~F.exists("slots", lambda p: p.doc != p["item"])
    weight = F.col("longest.best") - F.size(F.filter("agreed", lambda p: p["item"].rlike(UNSPACED))) / 2
    enough = ((weight >= least_run) | (F.col("longest.best") == F.size("item_words"))) & (verbatim | (2 * fixed >= F.col("longest.best")))
    best = F.struct(
        F.col("longest.best").alias("run"), (-F.col("shift")).alias("shift"),
        verbatim.alias("verbatim"))
    # with so few words, another name makes another question
    renamed = F.exists("agreed", lambda p: p["item"].startswith(NAME) & (value(p.doc) != value(p["item"])))
    leaks = pairs.where(enough & consistent & ~(is_short & renamed)).select("doc_id", "row", "item_id", "item_row", "text", is_short.alias("short"), best.alias("best"))
    leaks = stored(leaks, "benchmark-leaks")
    texts = leaks.where("short").groupBy("item_row").agg(F.countDistinct("text").alias("texts"))
    usual = texts.where(F.col("texts") > max(usual_texts, usual_share * docs.count()))
    leaks = leaks.join(usual, "item_row", "left_anti")
    return leaks.groupBy("doc_id", "row", "item_id").agg(F.max("best").alias("best")).select(
        "doc_id", "row", "item_id", F.col("best.run").alias("run"), (-F.col("best.shift")).alias("start"), "best.verbatim")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, with all their columns."""
    return without(docs, contaminated(docs, benchmark))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the questions of the folder's ``benchmark`` table in all of its ``documents``."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("row")
