"""Language-model scores: word counts of the whole corpus under a gated recurrent network.

A word's probability is factored: the network gives the probability of the word's
class from everything read before, and the corpus counts give that of the word
within its class. Classes are the most frequent words, one each, and groups of the
other words by their last letters. The network is trained by truncated
backpropagation: a small sample gives a common start, then tasks train on all training
documents, a part of them in each round, and their networks are averaged. Its state
is carried from window to window, so a document is scored as one piece however long
it is.

Counts of frequent words, of which there can only be so many, travel to every task.
All other words meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import bounded_sample, fold, per_text, slices, split_words, stored, word_codes

END = "\n"  # the token after the last word; no word holds white space
SMOOTH = 0.1
WEIGHTS = ("embed", "hidden", "out", "bias")


@dataclass
class Classes:
    """Words with a class of their own, then groups of words by the hash of their last two letters."""

    words: pa.Array
    groups: int = 16

    def __len__(self) -> int:
        return len(self.words) + self.groups

    def of(self, words: pa.Array) -> np.ndarray:
        own = pc.index_in(words, self.words)
        tail = pc.utf8_slice_codeunits(words, -2)
        codes, tails = word_codes(tail)
        group = np.array([sum((i + 1) * b for i, b in enumerate(t.encode() * 3)) % self.groups for t in tails.to_pylist()], np.int64)
        return np.where(own.is_valid().to_numpy(zero_copy_only=False), pc.fill_null(own, 0).to_numpy(zero_copy_only=False), len(self.words) + group[codes] if len(group) else 0)


@dataclass
class Network:
    """A gated recurrent unit that reads class numbers and gives the log probability of the next one."""

    embed: np.ndarray  # (classes + 1, 3 x size): what each class adds to the gates; the last row starts a text
    hidden: np.ndarray  # (size, 3 x size)
    out: np.ndarray  # (size, classes)
    bias: np.ndarray

    def step(self, state: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        size = state.shape[1]
        put, had = self.embed[seen], state @ self.hidden
        gates = np.tanh(0.5 * (put[:, : 2 * size] + had[:, : 2 * size])) * 0.5 + 0.5
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(put[:, 2 * size :] + reset * had[:, 2 * size :])
        return state + update * (fresh - state), update, reset, fresh, had[:, 2 * size :]

    def softmax(self, states: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of all classes, and the log probability of each target. States lie in -1..1, so nothing overflows."""
        x = states @ self.out + self.bias
        chosen = x[np.arange(len(x)), target]
        np.exp(x, out=x)
        total = x.sum(axis=1)
        x /= total[:, None]
        return x, chosen - np.log(total)

    def score(self, classes: np.ndarray, offsets: np.ndarray, window: int = 64) -> np.ndarray:
        """Natural log probability of each text's classes. Texts run side by side, longest first, and drop out as they end."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        start, left = offsets[:-1][order], lengths[order]
        total = np.zeros(len(order))
        state = np.zeros((len(order), self.hidden.shape[0]), np.float32)
        seen = np.full(len(order), len(self.bias))
        for begin in range(0, int(left[0]) if len(left) else 0, window):
            states, targets, rows = [], [], []
            for t in range(begin, min(begin + window, int(left[0]))):
                live = int(np.searchsorted(-left, -t, side="left"))  # texts with more than t tokens
                state = self.step(state[:live], seen[:live])[0]
                seen = classes[start[:live] + t]
                states.append(state)
                targets.append(seen)
                rows.append(np.arange(live))
            target, row = np.concatenate(targets), np.concatenate(rows)
            joined = np.concatenate(states)
            for a in range(0, len(row), 20_000):  # bounds the memory of the softmax
                b = a + 20_000
                total += np.bincount(row[a:b], self.softmax(joined[a:b], target[a:b])[1], len(order))
        result = np.zeros(len(order))
        result[order] = total
        return result


def train(sequences: list[np.ndarray], classes: int, size: int = 16, window: int = 24, lanes: int = 64, rounds: int = 3, rate: float = 0.01, seed: int = 5, start: Network | None = None) -> Network:
    """Truncated backpropagation through ``window`` steps over ``lanes`` streams of whole documents, with Adam, from ``start`` if given."""
    random = np.random.default_rng(seed)
    count = np.bincount(np.concatenate(sequences), minlength=classes) + 1.0
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    net = Network(draw(classes + 1, 3 * size), draw(size, 3 * size), np.zeros((size, classes), np.float32), np.log(count / count.sum()).astype(np.float32))
    net = replace(start) if start else net
    names = WEIGHTS
    mean, square, turn = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    for _ in range(rounds):
        pieces = [np.concatenate([[-1], sequences[i]]) for i in random.permutation(len(sequences))]
        stream = np.concatenate(pieces)
        steps = len(stream) // lanes
        if steps < 2:
            lanes, steps = 1, len(stream)
        stream = stream[: lanes * steps].reshape(lanes, steps)
        state = np.zeros((lanes, size), np.float32)
        for a in range(0, steps - 1, window):
            kept, n = [], 0
            change = {n: np.zeros_like(getattr(net, n)) for n in names}
            for t in range(a, min(a + window, steps - 1)):
                seen, target = stream[:, t], stream[:, t + 1]
                state = np.where((seen == -1)[:, None], np.float32(0), state)
                new, update, reset, fresh, had = net.step(state, np.where(seen == -1, classes, seen))
                kept.append((state, np.where(seen == -1, classes, seen), seen, target, new, update, reset, fresh, had))
                state = new
            later = np.zeros_like(state)
            for old, put, seen, target, new, update, reset, fresh, had in reversed(kept):
                real = target >= 0
                error = net.softmax(new, np.maximum(target, 0))[0] * real[:, None]
                error[np.flatnonzero(real), target[real]] -= 1
                n += int(real.sum())
                change["out"] += new.T @ error
                change["bias"] += error.sum(axis=0)
                back = later + error @ net.out.T
                to_fresh = back * update * (1 - fresh**2)
                to_reset = to_fresh * had * reset * (1 - reset)
                to_update = back * (fresh - old) * update * (1 - update)
                gates = np.concatenate([to_update, to_reset, to_fresh], axis=1)
                inner = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
                np.add.at(change["embed"], put, gates)
                change["hidden"] += old.T @ inner
                later = (back * (1 - update) + inner @ net.hidden.T) * (seen != -1)[:, None]
            turn += 1
            for name in names:
                step = np.clip(change[name] / max(1, n), -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * step
                square[name] = 0.99 * square[name] + 0.01 * step**2
                move = mean[name] / (1 - 0.9**turn) / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-6)
                setattr(net, name, (getattr(net, name) - rate * move).astype(np.float32))
    return net


def with_ends(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Token codes, distinct tokens and offsets of texts in lower case (A to Z), each closed by the end token."""
    words, offsets = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    codes, distinct = word_codes(words)
    return np.insert(codes, offsets[1:], len(distinct)), pa.concat_arrays([distinct, pa.array([END], distinct.type)]), offsets + np.arange(len(offsets))


def train_on_all(training: DataFrame, classes: Classes, net: Network, rounds: int) -> Network:
    """Go on training ``net`` on every text once: each round takes its share of the rows, and averages the tasks' networks by tokens.

    Weights are summed in the shuffle, so the driver holds one network however many tasks there are.
    """
    def learn(start: Network, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = start, 0
        for batch in slices(batches, "text", 2 << 20):
            codes, distinct, offsets = with_ends(batch.column("text"))
            read = classes.of(distinct)[codes]
            lanes = max(1, min(256, len(read) // 1500))
            own = train([read[a:b] for a, b in zip(offsets, offsets[1:], strict=False)], len(classes), lanes=lanes, rounds=1, rate=0.005, start=own)
            tokens += len(read)
        if tokens:
            flat = np.concatenate([*(getattr(own, name).ravel() for name in WEIGHTS), [1.0]]).astype(np.float64) * tokens
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["at", "total"])

    share = F.pmod(F.xxhash64("doc_id", "text", F.lit("round")), F.lit(rounds))
    for turn in range(rounds):
        part = training.where(share == turn).select("text").mapInArrow(lambda batches, start=net: learn(start, batches), "at long, total double")
        sums = np.array([r.total for r in part.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()])
        if len(sums):
            ends = np.cumsum([getattr(net, name).size for name in WEIGHTS])
            mean = np.split((sums[:-1] / sums[-1]).astype(np.float32), ends[:-1])
            net = Network(*(m.reshape(getattr(net, name).shape) for name, m in zip(WEIGHTS, mean, strict=True)))
    return net


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in all texts: ``word`` and ``count``. Summed per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 6 << 20):
            codes, distinct, _ = with_ends(batch.column("text"))
            yield pa.RecordBatch.from_arrays([distinct, pa.array(np.bincount(codes, minlength=len(distinct)))], ["word", "count"])

    counted = docs.select("text").mapInArrow(run, "word string, count long")
    return counted.where("count > 0").groupBy("word").agg(F.sum("count").alias("count"))


def score_texts(docs: DataFrame, training: DataFrame, own_classes: int = 31, sample_rows: int = 1000, frequent: int = 20_000, rounds: int = 3) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, ``base_score`` and ``score``, both log10 probabilities.

    ``base_score`` takes words as independent draws from the smoothed counts of ``training``; ``score`` is the
    network's. Null and empty texts are scored for their end token alone. Rows are told apart by doc_id, which is
    expected to be unique; of repeated rows each is scored in full, and further columns are ignored. An empty
    training table makes every word unknown.
    """
    counts = stored(word_counts(training), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n, whole = totals.n, totals.n + SMOOTH * (totals.v + 1)
    # at most ``frequent`` words can make up more than one in ``frequent`` tokens each
    top = sorted(((r["count"], r.word) for r in counts.where(F.col("count") * frequent > n).collect()), key=lambda r: (-r[0], r[1]))
    classes = Classes(pa.array([w for _, w in top if w != END][:own_classes] + [END], pa.string()))

    def class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(classes.of(batch.column("word"))), batch.column("count")], ["class", "count"])

    sizes = counts.mapInArrow(class_sizes, "class long, count long").groupBy("class").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect()
    mass = np.full(len(classes), SMOOTH)  # of each class: its tokens, smoothed, and one unknown word
    for r in sizes:
        mass[r["class"]] += r.n + SMOOTH * r.v

    sample = bounded_sample(training.withColumn("part", F.lit(0)), "part", "doc_id", sample_rows).select("doc_id", "text").collect()
    texts = pa.array([r.text for r in sorted(sample, key=lambda r: (str(r.doc_id), r.text or ""))], pa.string())
    codes, distinct, offsets = with_ends(texts)
    read = classes.of(distinct)[codes]
    net = train([read[a:b] for a, b in zip(offsets, offsets[1:], strict=False)] or [np.zeros(1, np.int64)], len(classes))
    net = train_on_all(training, classes, net, rounds)

    known = pa.array([w for _, w in top], pa.string())
    known_count = np.array([c for c, _ in top] + [0], np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 6 << 20):
            codes, distinct, offsets = with_ends(batch.column("text"))
            own = classes.of(distinct)
            at = pc.fill_null(pc.index_in(distinct, known), len(known)).to_numpy(zero_copy_only=False)
            count = known_count[at]
            base = np.log10((count + SMOOTH) / whole)
            rare = (at == len(known))[codes]
            place = per_text(np.where(rare, 0.0, base[codes]), offsets)
            within = per_text(np.log10(mass / whole)[own][codes], offsets)
            text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            pairs, times = np.unique(text[rare] * len(distinct) + codes[rare], return_counts=True)
            ends = np.searchsorted(pairs // max(1, len(distinct)), np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(per_text((~rare).astype(np.int64), offsets)), pa.array(place),
                pa.array(net.score(own[codes], offsets) / np.log(10) - within),
                pa.ListArray.from_arrays(pa.array(ends), distinct.take(pa.array(pairs % max(1, len(distinct))))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(times)),
            ], ["doc_id", "n_tokens", "n_known", "place", "gain", "words", "times"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {ids}, n_tokens long, n_known long, place double, gain double, words array<string>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", "x.words", "x.times")
    found = rare.join(counts.where(F.col("count") * frequent <= n), F.col("words") == F.col("word"), "left")
    value = F.log10((F.coalesce("count", F.lit(0)) + SMOOTH) / whole)
    found = found.groupBy("row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("times"))).alias("found"), F.sum(F.col("times") * value).alias("rest"))
    base = F.col("place") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("words", "times").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one tenth of the rows, by id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold("doc_id", 10) == 0
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
