"""Packed sequences against the tokenizer itself. All documents are made up for the tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockroom.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_piece_lengths():
    assert packing.piece_lengths(5, 4) == [4, 1]
    assert packing.piece_lengths(2048 * 2 + 7, 2048) == [2048, 2048, 4, 2, 1]
    assert packing.piece_lengths(1, 1) == [1]


def test_sequences_hold_every_token_once(spark):
    texts = ["plain words, and more", None, "", " \n", "Ünï ©ödé 漢字 😀", "long " * 5000 + "end", "plain words, and more"]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.pack_documents(docs, PATH, end_id=1, longest=64).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted((i // 2, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in enumerate(texts))

    assert all(len(r.ids) == r.length <= 64 and r.length & (r.length - 1) == 0 for r in rows)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    # sequence ids grow along a task's documents, so they put the pieces of documents with equal ids in order
    built, current = [], defaultdict(list)
    for r in sorted(rows, key=lambda r: r.sequence_id):
        assert r.start == len(current[r.doc_id])
        current[r.doc_id] += r.ids
        if len(current[r.doc_id]) == r.doc_tokens:
            built.append((r.doc_id, current.pop(r.doc_id)))
    assert sorted(built) == expected and not any(current.values())


def test_no_documents_and_odd_lengths(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, PATH).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, PATH, longest=100)
