"""Language identification: averaged hashed subword embeddings under a linear softmax.

Every text is the average of the embeddings of its byte trigrams and pentagrams,
each hashed into a table, and a linear softmax turns that average into language
probabilities. Embeddings and softmax are trained together by stochastic gradient
descent in numpy, on a bounded sample with equal shares of each language. The
probabilities are then calibrated on rows held back from training, together with
the confidence below which an answer should be rejected.

Once trained, the product of embeddings and softmax is one table with a number
per subword and language, so scoring a text costs one look-up per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import bounded_sample, fold, slices, text_bytes

BUCKETS = 1 << 16
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # one row per hashed subword, and a last row of zeros
    bias: np.ndarray
    temperature: float
    least_score: float  # answers below this are better rejected

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probabilities, one row per text and one column per language."""
        data, offsets = text_bytes(texts)
        total = np.tile(self.bias, (len(texts), 1)).astype(np.float64)
        filled = np.flatnonzero(np.diff(offsets))
        if len(filled):
            share = np.zeros((len(filled), len(self.languages)))
            count = np.zeros(len(filled))
            for buckets in subwords(data, offsets):
                share += np.add.reduceat(self.logits[buckets], offsets[:-1][filled], axis=0)
                count += np.add.reduceat((buckets < BUCKETS).astype(np.int64), offsets[:-1][filled])
            total[filled] += share / np.maximum(count, 1)[:, None]
        return softmax(total / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the trigram, then of the pentagram, that starts at each byte; ``BUCKETS`` where it would leave its text.

    Letters count in lower case, and digits, marks and white space all as a space.
    """
    table = np.arange(256, dtype=np.uint32)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    letters = table[data]
    for size in (3, 5):
        key = np.zeros(len(data), np.uint32)
        for step in range(min(size, len(data))):
            key[: len(data) - step] = key[: len(data) - step] * np.uint32(0x01000193) + letters[step:]
        key = (key * np.uint32(0x9E3779B1)) >> np.uint32(16)
        for step in range(1, size):
            key[offsets[1:][np.diff(offsets) >= step] - step] = BUCKETS
        yield key


def train(texts: list[str], langs: list[str], size: int = 12, rounds: int = 4, rate: float = 20.0, seed: int = 3) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the rows; calibrate on the rest."""
    names = sorted(set(langs))
    target = np.array([names.index(x) for x in langs], np.int64)
    rows = []
    for text in texts:
        found = np.concatenate(list(subwords(*text_bytes(pa.array([text])))))
        buckets, count = np.unique(found[found < BUCKETS], return_counts=True)
        rows.append((buckets.astype(np.int64), (count / max(1, count.sum()))[:, None]))
    random = np.random.default_rng(seed)
    embed, out, bias = random.normal(0, 0.1, (BUCKETS, size)), np.zeros((size, len(names))), np.zeros(len(names))
    held = np.arange(len(rows)) % 5 == 4 if len(rows) >= 50 else np.zeros(len(rows), bool)
    fit = np.flatnonzero(~held)
    for turn in range(rounds):
        step = rate * (1 - turn / rounds)
        for i in random.permutation(fit):
            buckets, share = rows[i]
            mean = (embed[buckets] * share).sum(axis=0)
            error = softmax((mean @ out + bias)[None])[0]
            error[target[i]] -= 1
            back = out @ error
            out -= 0.02 * step * np.outer(mean, error)
            bias -= 0.0005 * step * error
            embed[buckets] -= step * share * back
    logits = np.concatenate([embed @ out, np.zeros((1, len(names)))]).astype(np.float32)
    model = LanguageModel(names, logits, bias, 1.0, 0.0)
    check = np.flatnonzero(held) if held.any() else fit
    raw = np.stack([(logits[rows[i][0]] * rows[i][1]).sum(axis=0) + bias for i in check])
    truth = target[check]
    loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(check)), truth] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    best = softmax(raw / model.temperature)
    right, score = best.argmax(axis=1) == truth, best.max(axis=1)
    order = np.argsort(-score)
    safe = np.flatnonzero(np.cumsum(right[order]) >= 0.98 * np.arange(1, len(order) + 1))
    model.least_score = float(score[order[safe[-1]]]) if len(safe) else 1.0
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: its id, ``lang_pred``, ``score`` and ``rejected``, from the text alone.

    Null texts and texts without a letter are ``und`` with score 0. ``rejected`` marks answers below the model's
    calibrated confidence. Repeated rows are scored alike; further columns are ignored.
    """
    names = np.array(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts = batch.column("text")
            score = model.scores(texts)
            worded = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best = np.where(worded, score.max(axis=1), 0.0)
            lang = np.where(worded, names[score.argmax(axis=1)], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(best), pa.array(best < model.least_score)],
                ["doc_id", "lang_pred", "score", "rejected"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, lang_pred string, score double, rejected boolean")


def fit_languages(docs: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Train on at most about ``per_language`` rows of each language that ``docs`` names; None where it names none."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    rows = bounded_sample(labelled, "lang", "doc_id", per_language).collect()
    rows.sort(key=lambda r: (str(r.doc_id), r.text))
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; one third of the rows, by id, is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    if model is None:
        model = LanguageModel([UNKNOWN], np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(1), 1.0, 0.0)
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
