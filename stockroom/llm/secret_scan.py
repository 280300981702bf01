"""Secret scan: known credential shapes, and random strings found by how badly they tokenise.

A subword vocabulary packs ordinary text into few tokens. Random strings have no
frequent parts, so they need many: few characters per token give them away.
Digests of known length, UUIDs, addresses and plain numbers are random too, but no
secrets, and are left out before the test.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import slices

#: Kinds of spans, in the order of spans that start together.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings that may be random: long runs of the characters that keys are written in.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Parts of such a run between separators; a UUID is a part of its own.
PART = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[A-Za-z0-9]+")
LEAST_CHARS = 20
#: Strings of letters may be long words of any language, so they must tokenise worse by this factor.
LETTERS_ONLY = 0.9
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}

#: How the vocabulary of the rank file splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_identifier(value: str) -> bool:
    """Digests, UUIDs and strings without letters: random perhaps, but not secret."""
    hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value)
    return bool(
        (hexadecimal and len(value) in DIGEST_LENGTHS) or UUID.search(value)
        or not re.search(r"[A-Za-z]", value))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the three known shapes."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def random_spans(text: str, vocabulary: tiktoken.Encoding, most_chars_per_token: float) -> list[tuple[int, int, str]]:
    """Long strings that need more than one token for every ``most_chars_per_token`` characters.

    Where a whole run of key characters passes as text, the stretches of random parts in it are tested by themselves,
    so that the words of a path don't hide the key behind them.
    """
    def odd(value: str) -> bool:
        limit = most_chars_per_token * (1 if re.search(r"[0-9]", value) else LETTERS_ONLY)
        return not is_identifier(value) and len(value) < limit * len(vocabulary.encode_ordinary(value))

    found = []
    for m in CANDIDATE.finditer(text):
        if odd(m[0]):
            found.append((m.start(), m.end(), "random"))
            continue
        stretches, joined = [], False
        for part in PART.finditer(m[0]):
            if not odd(part[0]):
                joined = joined and len(part[0]) < 4  # a key may hold a short part that looks like a word
            elif joined:
                stretches[-1][1] = part.end()
            else:
                stretches.append([part.start(), part.end()])
                joined = True
        found += [(m.start() + a, m.start() + b, "random") for a, b in stretches if b - a >= LEAST_CHARS and odd(m[0][a:b])]
    return found


def scan(docs: DataFrame, vocabulary_path: str, most_chars_per_token: float = 2.0) -> DataFrame:
    """Per document: its id and ``found``, an array of (kind, start, end, value) in order of start, then kind.

    Positions are code points, the end exclusive. Null and empty texts have no spans. Repeated rows give repeated
    results; further columns are ignored.
    """
    fields = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_path)
        for batch in slices(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                spans = [*base_spans(text), *random_spans(text, vocabulary, most_chars_per_token)] if text else []
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                found.append([(kind, start, end, text[start:end]) for start, end, kind in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(fields))], ["doc_id", "found"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {ids}, found array<struct<kind: string, start: long, end: long, value: string>>")


def document_secrets(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Scan every document; spans are written ``kind:start:end``, without the secrets themselves.

    The vocabulary is a rank file that every executor can read; by default the one in ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"), path)
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(F.filter("found", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"), count("random"))
