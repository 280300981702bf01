"""Token ids in binary record files with a separate index of offsets.

Each document is one record: its length, a masked checksum of the length, its ids,
and a masked checksum of the ids. Records are told apart without reading their
ids, and damage is noticed. A second file holds the offset of each record, so a
training job can read records in any order. Files are numbered in ascending order of
document id.

Every task writes its own file and renames it when complete, so a task that is
repeated after a lost executor replaces its file with the same content.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.text import shared_folder, slices, split_words, word_codes

LENGTH, CHECK = "<Q", "<I"  # of a record's length in bytes, and of each checksum
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u8")])
#: A worker keeps the ids of about so many distinct words between slices, which bounds what it holds for later tasks.
KEPT_WORDS = 400_000

#: Text that a task encodes at a time.
SLICE_BYTES = 4 << 20

#: Words of Latin letters alone, and the marks that may follow one: such a word is encoded in lower case, without its mark.
PLAIN = r"^[a-z\x{DF}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]+$"
MARKS = ".,;:!?"
#: Runs that a tokenizer with word ends encodes apart, and what it may cut otherwise: apostrophes, special tokens, and
#: letters whose form can change before encoding.
RUNS = r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
UNEVEN = r"'|<\||[^\x21-\x7E\x{A1}-\x{AC}\x{AE}-\x{12F}\x{131}-\x{17F}\x{2010}-\x{2027}]"


def masked(data: bytes) -> int:
    """CRC-32 turned and shifted, so that checksums of data that holds checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(ids: np.ndarray) -> bytes:
    data, length = ids.tobytes(), struct.pack(LENGTH, ids.nbytes)
    return b"".join((length, struct.pack(CHECK, masked(length)), data, struct.pack(CHECK, masked(data))))


def read_record(file: pa.NativeFile, width: str) -> np.ndarray:
    """The ids of the record at the file's position; an error if either checksum fails."""
    length = file.read(8)
    if masked(length) != struct.unpack(CHECK, file.read(4))[0]:
        raise ValueError("damaged record length")
    data = file.read(struct.unpack(LENGTH, length)[0])
    if masked(data) != struct.unpack(CHECK, file.read(4))[0]:
        raise ValueError("damaged record")
    return np.frombuffer(data, width)


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder address; addresses without a scheme are local or mounted paths."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), os.path.abspath(folder))


def ranges(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all ranges ``first`` to ``first + size`` in a row, and the offset of each range in them."""
    to = np.concatenate([[0], np.cumsum(size)])
    return np.arange(to[-1]) + np.repeat(first - to[:-1], size), to


class WordEncoder:
    """Ids of whole texts from the ids of their words, for tokenizers that never join what white space parts."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.closes = np.zeros(self.size, bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        # the same model without the search for runs, which takes half of the time and finds nothing in plain words
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        marks = [self._ids(self.tokenizer, mark) for mark in MARKS]
        self.splits_marks = self.closes.any() and all(len(ids) == 1 for ids in marks) and all(
            np.array_equal(self._ids(self.tokenizer, "\xc9Ta" + mark), np.append(self._ids(self.letters, "\xe9ta"), ids))
            for mark, ids in zip(MARKS, marks, strict=True))
        self.marks = np.concatenate(marks)
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    @staticmethod
    def _ids(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, words: pa.Array, runs: np.ndarray, tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has; ``runs`` are the parts that each is encoded in.

        Encoding words as one text is much faster than one by one. A tokenizer with word ends marks the last id of
        each run of letters or marks and of each digit, which tells where a word's ids stop. Where the marks do not
        add up, or without a ``tokenizer`` for joined words, as with contractions, words are encoded singly.
        """
        if tokenizer is not None and self.closes.any():
            ids = self._ids(tokenizer, " ".join(words.to_pylist()))
            last = np.flatnonzero(self.closes[ids])
            if len(last) == runs.sum() and runs.all():
                return ids, np.diff(last[np.cumsum(runs) - 1] + 1, prepend=0)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.array([i for ids in encoded for i in ids], np.uint32), np.array([len(ids) for ids in encoded], np.int64)

    def _learn(self, words: pa.Array, plain: bool) -> None:
        """Encode new words and keep their ids after those of the words known so far."""
        runs, uneven = np.ones(len(words), np.int64), np.zeros(len(words), bool)
        if not plain:
            runs = pc.count_substring_regex(words, RUNS).to_numpy(zero_copy_only=False)
            uneven = pc.match_substring_regex(words, UNEVEN).to_numpy(zero_copy_only=False)
        fresh, sizes = [], []
        for first in range(0, len(words), 500):
            some = slice(first, first + 500)
            joined = self.letters if plain else None if uneven[some].any() else self.tokenizer
            ids, lengths = self._encode_words(words[some], runs[some], joined)
            fresh.append(ids)
            sizes.append(lengths)
        self.ids = np.concatenate([self.ids, *fresh])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        self.words = pa.concat_arrays([self.words, words])

    def _distinct_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, and the offsets of the words in them."""
        stems = pc.utf8_lower(words)
        bare = pc.ascii_rtrim(stems, characters=MARKS)
        cut = pc.subtract(pc.binary_length(stems), pc.binary_length(bare)).to_numpy(zero_copy_only=False)
        plain = pc.match_substring_regex(bare, PLAIN).to_numpy(zero_copy_only=False) & (cut <= 1) & self.splits_marks
        # the sign I with dot and a few others change when lowered; they count as they are written
        plain &= ~pc.match_substring_regex(words, UNEVEN).to_numpy(zero_copy_only=False)
        codes, keys = word_codes(pc.if_else(pa.array(plain), bare, words))
        is_plain = np.zeros(len(keys), bool)
        is_plain[codes[plain]] = True
        if len(self.words) > KEPT_WORDS:
            self._forget()
        place = pc.fill_null(pc.index_in(keys, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        for kind in (True, False):
            new = (place < 0) & (is_plain == kind)
            place[new] = len(self.words) + np.arange(new.sum())
            if new.any():
                self._learn(keys.filter(pa.array(new)), kind)
        known = place[codes]
        # each word is its stem's ids and, where a mark was cut off, the mark's id
        marked = plain & (cut == 1)
        mark = pc.index_in(pc.utf8_slice_codeunits(words, -1), pa.array(list(MARKS)))
        mark = np.where(marked, pc.fill_null(mark, 0).to_numpy(zero_copy_only=False), 0)
        first = np.column_stack([self.ends[known], len(self.ids) + mark]).ravel()
        size = np.column_stack([self.ends[known + 1] - self.ends[known], marked]).ravel()
        source, to = ranges(first, size)
        return np.concatenate([self.ids, self.marks])[source], to[::2]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by ``end_id``, and the offsets of the texts in them."""
        words, offsets = split_words(texts)
        codes, distinct = word_codes(words)
        ids, ends = self._distinct_ids(distinct) if len(distinct) else (np.zeros(0, np.uint32), np.zeros(1, np.int64))
        first, size = ends[codes], ends[codes + 1] - ends[codes]
        # the end id of each text is one more piece, after its last word
        closing = offsets[1:]
        source, to = ranges(np.insert(first, closing, len(ids)), np.insert(size, closing, 1))
        return np.append(ids, np.uint32(end_id))[source], to[np.concatenate([[0], closing + np.arange(1, len(closing) + 1)])]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks find loaded and with the words it knows."""
    return WordEncoder(path)


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode every text and write record and index files under ``folder``; returns one row per file, by ``part``.

    Null texts count as empty and hold the end id alone. Rows with equal ids lie side by side, and rows without an
    id come first, under id -1 in the index. Further columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        part, encoder = context.partitionId(), word_encoder(tokenizer_path)
        width = "<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4"
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        attempt = f"{path}/.{part:06d}-{context.taskAttemptId()}"
        index, offset = [], 0
        with store.open_output_stream(f"{attempt}.rec") as out:
            for batch in slices(batches, "text", SLICE_BYTES):
                ids, ends = encoder.encode(batch.column("text"), end_id)
                ids = ids.astype(width)
                rows = np.zeros(batch.num_rows, INDEX)
                rows["doc_id"] = pc.fill_null(batch.column("doc_id"), -1).to_numpy(zero_copy_only=False)
                rows["n_tokens"] = np.diff(ends)
                for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
                    rows["offset"][i] = offset
                    offset += out.write(frame(ids[a:b]))
                index.append(rows)
        if not index:
            store.delete_file(f"{attempt}.rec")
            return
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks, also of other jobs
        listed = np.concatenate(index)
        with store.open_output_stream(f"{attempt}.idx") as out:
            out.write(listed.tobytes())
        for kind in ("rec", "idx"):
            store.move(f"{attempt}.{kind}", f"{path}/{part:06d}.{kind}")
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int64()), "path": [f"{folder}/{part:06d}"], "width": [width],
            "rows": pa.array([len(listed)], pa.int64()), "ids": pa.array([int(listed["n_tokens"].sum())], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(run, "part long, path string, width string, rows long, ids long").collect()
    return docs.sparkSession.createDataFrame(files, "part long, path string, width string, rows long, ids long")


def read_records(files: DataFrame) -> DataFrame:
    """Read record files back: per document its id, ``start``, ``n_tokens`` and ``ids_crc32`` over 32-bit ids.

    ``start`` counts the ids of all documents before it. Every record is found by its offset in the index, and its
    checksums are checked.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_store(row["path"])
                with store.open_input_stream(f"{path}.idx") as file:
                    index = np.frombuffer(file.read(), INDEX)
                start = row["before"] + np.cumsum(index["n_tokens"].astype(np.int64)) - index["n_tokens"].astype(np.int64)
                with store.open_input_file(f"{path}.rec") as file:
                    crc = []
                    for offset in index["offset"]:
                        file.seek(int(offset))
                        crc.append(zlib.crc32(read_record(file, row["width"]).astype("<u4").tobytes()))
                ids = pa.array(index["doc_id"], mask=index["doc_id"] == -1)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(start), pa.array(index["n_tokens"].astype(np.int64)), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("part", "path", "width", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count()), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all texts as records to a new shared folder, and read them back."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_records(write_records(docs, shared_folder(docs.sparkSession, "token-records"), path, end_id))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode, write and read back every document of the folder's ``documents`` table."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
