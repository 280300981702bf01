"""Toxicity by a linear-chain conditional random field over words.

The chain tags each word as toxic or not. A word's evidence comes from the word
itself and its beginnings, learned from labelled words; the chain adds how toxic
words follow one another. Documents carry one label each, so words are labelled
first: in toxic documents, those whose parts hardly occur in clean ones.
Forward-backward marginals give the offending words and, summed up and
calibrated, the score of the document.

Most words carry no evidence at all. Runs of such words are crossed in one step
by a power of the chain's transition matrix, which gives the same marginals as
visiting every word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import bounded_sample, fold, slices, split_words, stored, word_codes

MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: A word's parts: itself, and its beginnings of so many letters.
BEGINNINGS = (4, 5, 6, 7)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass
class ToxicityModel:
    parts: list[pa.Array] = field(default_factory=list)  # known whole words, then known beginnings of each length
    weights: list[np.ndarray] = field(default_factory=list)
    step: np.ndarray = field(default_factory=lambda: np.eye(2))  # potential of the next word's tag, without evidence
    scale: tuple[float, float] = (0.0, 0.0)  # document score from the log of the expected toxic words

    def evidence(self, words: pa.Array) -> np.ndarray:
        """Summed weights of each distinct word's known parts; 0 where none is known."""
        total = np.zeros(len(words) + 1)[: len(words)]
        for values, known, weight in zip(word_parts(words), self.parts, self.weights, strict=True):
            at = pc.fill_null(pc.index_in(values, known), len(known)).to_numpy(zero_copy_only=False)
            total += np.append(weight, 0.0)[at]
        return total

    def score(self, expected: np.ndarray) -> np.ndarray:
        slope, shift = self.scale
        return 1 / (1 + np.exp(-(slope * np.log(expected + 1e-3) + shift))) if slope else np.zeros(len(expected))


def word_parts(words: pa.Array) -> list[pa.Array]:
    """Words in lower case without outer marks, and their beginnings; null where a word is shorter."""
    bare = pc.utf8_lower(pc.ascii_trim(words, MARKS))
    length = pc.utf8_length(bare)
    begins = [pc.if_else(pc.greater(length, n), pc.utf8_slice_codeunits(bare, 0, n), None) for n in BEGINNINGS]
    return [pc.if_else(pc.greater(length, 0), bare, None), *begins]


def crossing(step: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """``step`` to the power of each gap, scaled so that it neither vanishes nor overflows."""
    values, vectors = np.linalg.eig(step)
    values, vectors = values.real, vectors.real
    powers = (values / np.abs(values).max())[None, :] ** gaps[:, None]
    return np.einsum("ij,nj,jk->nik", vectors, powers, np.linalg.inv(vectors))


def marginals(step: np.ndarray, evidence: np.ndarray, position: np.ndarray, text: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Probability of the toxic tag for each word with evidence, by messages passed forward and backward.

    Words with evidence come in order of ``text``, then ``position``; ``n_words`` is the length of every text.
    """
    n = len(text)
    if not n:
        return np.zeros(0)
    first = np.concatenate([[True], text[1:] != text[:-1]])
    start = np.flatnonzero(first)
    rank = np.arange(n) - start[np.cumsum(first) - 1]
    last = np.concatenate([first[1:], [True]])
    into = crossing(step, position - np.where(first, -1, np.concatenate([[0], position[:-1]])))
    boost = np.stack([np.ones(n), np.exp(np.clip(evidence, -30, 30))], axis=1)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    by_rank = np.argsort(rank, kind="stable")
    edges = np.searchsorted(rank[by_rank], np.arange(rank.max() + 2))
    behind[last] = crossing(step, (n_words[text] - 1 - position)[last]).sum(axis=2)
    behind[last] /= behind[last].sum(axis=1, keepdims=True)
    for k in range(len(edges) - 1):
        now = by_rank[edges[k] : edges[k + 1]]
        came = np.tile([1.0, 0.0], (len(now), 1)) if k == 0 else ahead[now - 1]
        ahead[now] = np.einsum("ni,nij->nj", came, into[now]) * boost[now]
        ahead[now] /= ahead[now].sum(axis=1, keepdims=True)
    for k in range(len(edges) - 2, 0, -1):
        now = by_rank[edges[k] : edges[k + 1]]
        back = np.einsum("nij,nj->ni", into[now], boost[now] * behind[now])
        behind[now - 1] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1)


def tag(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word number and toxic probability of every word with evidence."""
    words, offsets = split_words(texts)
    codes, distinct = word_codes(words)
    evidence = model.evidence(distinct)[codes]
    at = np.flatnonzero(evidence)
    text = np.searchsorted(offsets, at, side="right") - 1
    position = at - offsets[text]
    return text, position, marginals(model.step, evidence[at], position, text, np.diff(offsets))


def expected_words(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Expected number of toxic words in each text."""
    text, _, share = tag(model, texts)
    return np.bincount(text, share, len(texts))


def telling_parts(rows: DataFrame, least_texts: int = 3, least_odds: float = 20.0) -> list[pa.Array]:
    """Words and beginnings found in at least ``least_texts`` toxic texts, and ``least_odds`` times likelier there.

    Texts are counted where they are; only what tells toxic from clean texts comes to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                parts = word_parts(split_words(pa.array([text.as_py()]))[0].unique())
                texts[toxic].update((kind, p) for kind, part in enumerate(parts) for p in part.drop_null().unique().to_pylist())
            found = list(texts[0].keys() | texts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.int32()), pa.array([p for _, p in found], pa.string()),
                 *(pa.array([texts[t][f] for f in found], pa.int64()) for t in (0, 1))], ["kind", "part", "clean", "toxic"])

    totals = rows.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    share = max(1, totals["all"] - totals.toxic) / totals.toxic
    counted = rows.select("text", "toxic").mapInArrow(count, "kind int, part string, clean long, toxic long").groupBy("kind", "part").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = counted.where((F.col("toxic") >= least_texts) & (F.col("toxic") * share >= least_odds * (F.col("clean") + 0.5))).collect()
    return [pa.array(sorted(r.part for r in telling if r.kind == kind), pa.string()) for kind in range(1 + len(BEGINNINGS))]


def pieces(rows: DataFrame, parts: list[pa.Array], width: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``width`` words as places of their parts in ``parts``, and whether each stands in a toxic text.

    Pieces with a telling part are taken, and every tenth of the others; of these, about ``most`` by a hash.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, offsets = split_words(batch.column("text"))
            codes, distinct = word_codes(words)
            found = [pc.fill_null(pc.index_in(v, k), len(k)).to_numpy(zero_copy_only=False)[codes] for v, k in zip(word_parts(distinct), parts, strict=True)]
            known = np.any([f < len(k) for f, k in zip(found, parts, strict=True)], axis=0)
            taken, toxic = [], []
            for label, start, end in zip(batch.column("toxic").to_pylist(), offsets, offsets[1:], strict=False):
                for number, first in enumerate(range(start, end, width)):
                    last = min(first + width, end)
                    if number % 10 == 0 or known[first:last].any():
                        piece = np.array([[len(k)] * width for k in parts], np.int32)  # a short piece ends with unknown words
                        piece[:, : last - first] = [f[first:last] for f in found]
                        taken.append(piece.tobytes())
                        toxic.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(taken, pa.binary()), pa.array(toxic, pa.int32())], ["places", "toxic"])

    cuts = stored(rows.select("text", "toxic").mapInArrow(cut, "places binary, toxic int"), "toxicity-pieces")
    share = min(1.0, most / max(1, cuts.count()))
    kept = cuts.where(F.pmod(F.xxhash64("places", "toxic"), F.lit(1_000_000)) < share * 1_000_000).orderBy("toxic", "places").collect()
    places = np.frombuffer(b"".join(r.places for r in kept), np.int32).reshape(-1, len(parts), width)
    return places, np.array([r.toxic for r in kept], bool)


def fit_chain(parts: list[pa.Array], places: np.ndarray, toxic: np.ndarray, rounds: int = 60, rate: float = 0.3) -> ToxicityModel:
    """Fit the chain by gradient descent on pieces of texts; telling words of toxic texts are labelled as toxic."""
    found = [places[:, kind] for kind in range(len(parts))]
    truth = (np.any([f < len(k) for f, k in zip(found, parts, strict=True)], axis=0) & toxic[:, None]).astype(int)
    weights, chain = [np.zeros(len(k)) for k in parts], np.array([[0.0, -3.0], [0.0, -2.0]])
    before = np.concatenate([np.zeros((len(truth), 1), int), truth[:, :-1]], axis=1)
    seen = np.array([[((before == i) & (truth == j)).sum() for j in (0, 1)] for i in (0, 1)]) / truth.size
    for _ in range(rounds):
        extra = sum(np.append(w, 0.0)[f] for w, f in zip(weights, found, strict=True))
        boost, step = np.stack([np.ones_like(extra), np.exp(np.clip(extra, -30, 30))], axis=2), np.exp(chain)
        ahead, behind = np.zeros_like(boost), np.ones_like(boost)
        came = np.tile([1.0, 0.0], (len(truth), 1))
        for t in range(truth.shape[1]):
            came = (came @ step) * boost[:, t]
            ahead[:, t] = came = came / came.sum(axis=1, keepdims=True)
        for t in range(truth.shape[1] - 1, 0, -1):
            back = (boost[:, t] * behind[:, t]) @ step.T
            behind[:, t - 1] = back / back.sum(axis=1, keepdims=True)
        origin = np.concatenate([np.tile([1.0, 0.0], (len(truth), 1, 1)), ahead[:, :-1]], axis=1)
        pair = origin[..., :, None] * step * (boost * behind)[..., None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        chain += rate * 20 * (seen - pair.mean(axis=(0, 1)))
        chain -= chain[0, 0]
        error = truth - pair.sum(axis=2)[..., 1]
        for w, f, k in zip(weights, found, parts, strict=True):
            total, times = np.bincount(f.ravel(), error.ravel(), len(k) + 1)[:-1], np.bincount(f.ravel(), minlength=len(k) + 1)[:-1]
            w += 10 * rate * (total / np.maximum(times, 1) - 0.002 * w)
    return ToxicityModel(parts, weights, np.exp(chain))


def calibrate(model: ToxicityModel, rows: DataFrame) -> None:
    """Fit the score of a document to the labels, by its expected toxic words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(expected_words(model, batch.column("text"))), batch.column("toxic")], ["expected", "toxic"])

    found = sorted(rows.select("text", "toxic").mapInArrow(run, "expected double, toxic int").collect())
    value, toxic = np.log(np.array([r.expected for r in found]) + 1e-3), np.array([r.toxic for r in found])
    slope, shift = 0.0, 0.0
    for _ in range(3000):
        error = toxic - 1 / (1 + np.exp(-(slope * value + shift)))
        slope += 0.1 * ((error * value).mean() - 0.001 * slope)
        shift += 0.1 * error.mean()
    model.scale = (float(slope), float(shift))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: its id, ``score`` from 0 to 1, and ``spans``, the offending words as code point ranges.

    Null and empty texts are scored like clean ones. Repeated rows are scored alike; further columns are ignored.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            text, position, share = tag(model, texts)
            spans: list[list] = [[] for _ in range(len(texts))]
            toxic = share >= 0.5
            for i in np.unique(text[toxic]):
                words = [m.span() for m in WORD.finditer(texts[int(i)].as_py())]
                spans[i] = [words[p] for p in position[toxic & (text == i)]]
            score = model.score(np.bincount(text, share, len(texts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array(spans, spans_type)], ["doc_id", "score", "spans"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, score double, spans array<struct<start: long, end: long>>")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 4000, max_chars: int = 50_000, width: int = 40, most_pieces: int = 10_000
) -> ToxicityModel:
    """Train on at most about ``per_label`` toxic and as many clean documents of those that ``labels`` marks.

    Labelled documents over ``max_chars`` characters are left out. The driver gets about ``most_pieces`` pieces of
    ``width`` words, and one number for each document. Without documents of both labels, nothing counts as toxic.
    """
    marked = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    # the sample is drawn from the labels, so it is small enough to be broadcast and no text is shuffled
    chosen = bounded_sample(marked, "toxic", "doc_id", per_label, None)
    rows = stored(docs.where(F.length("text") <= max_chars).select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    if rows.select("toxic").distinct().count() < 2:
        return ToxicityModel([pa.array([], pa.string())] * (1 + len(BEGINNINGS)), [np.zeros(0)] * (1 + len(BEGINNINGS)))
    parts = telling_parts(rows)
    model = fit_chain(parts, *pieces(rows, parts, width, most_pieces))
    calibrate(model, rows)
    return model


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Score every document; one third of the rows, by id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
