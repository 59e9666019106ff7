"""Token sequences of fixed length, filled with documents that resemble each other.

Every document gets a vector of hashed byte triples, projected to three
dimensions.  A Hilbert curve through that space orders the documents, so that
neighbours in the order are alike.  Spark range-sorts them by their place on the
curve, and each partition cuts its stream of tokens into full sequences.  What
is left at a partition's end fills sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.session import read_input

LENGTH, END = 4096, 2
TOKENIZER = "word_bpe_49k.json"
_AXES, _BITS = 3, 16
#: Texts are projected in blocks of about so many bytes.
_BLOCK = 1 << 20
#: Words whose ids a worker remembers.
_REMEMBERED = 600_000


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """A random sign per axis for every hashed byte triple."""
    return np.random.default_rng(0).choice(np.array([-1, 1], np.int8), size=(_AXES, 1 << 14))


def _project(texts: list[bytes]) -> np.ndarray:
    """Three coordinates of 16 bits per text: the mean direction of its byte triples."""
    data = np.frombuffer(b"\0\0".join(texts) + b"\0\0\0", np.uint8).astype(np.uint32)
    triples = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    triples = triples * np.uint32(2654435761) >> np.uint32(18)
    sizes = np.array([len(t) + 2 for t in texts])
    starts = np.cumsum(sizes) - sizes
    mean = np.stack([np.add.reduceat(axis[triples], starts, dtype=np.int64) / sizes for axis in _directions()])
    return ((mean + 1) / 2 * ((1 << _BITS) - 1)).astype(np.uint64)


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer points, given as one row per axis."""
    x = points.astype(np.uint64).copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        top, low = one << np.uint64(bit), (one << np.uint64(bit)) - one
        for axis in range(len(x)):
            turned = (x[axis] & top) != 0
            swap = np.where(turned, np.uint64(0), (x[0] ^ x[axis]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip = np.where(x[-1] >> np.uint64(bit) & one, flip ^ ((one << np.uint64(bit)) - one), flip)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << one | axis >> np.uint64(bit) & one
    return key


def curve_places(texts: pd.Series) -> pd.Series:
    """The place of each text on the curve; null and empty texts come first."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    keys, start, size = [np.zeros(0, np.uint64)], 0, 0
    for i, text in enumerate(data, 1):
        size += len(text)
        if size >= _BLOCK or i == len(data):
            keys.append(hilbert_keys(_project(data[start:i])))
            start, size = i, 0
    return pd.Series(np.where([len(t) > 0 for t in data], np.concatenate(keys).astype(np.int64), -1))


class _Numbers(dict):
    """A number for every word, given at its first lookup."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTokenizer:
    """Token ids of texts, with the ids of each word worked out only once.

    For tokenizers that never join characters across white space.  A word costs
    one lookup of its number; the ids are then gathered for many texts at a time.
    """

    #: Characters that Python's ``split`` takes for white space, but a tokenizer doesn't.
    _NOT_BLANK = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses all cores
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.zeros(0, np.uint32)
        self._starts, self._ends = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where those of each word end."""
        # letters alone mostly stay one word, and such words are read faster as one text
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False) if words[0].isalpha() else None
        places = np.array(found.word_ids if found else [], np.int64)
        if not len(places) or places[-1] + 1 != len(words):
            found = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            places = np.array(found.word_ids, np.int64)
        return np.array(found.ids, np.uint32), np.searchsorted(places, np.arange(1, len(words) + 1))

    def _learn(self) -> None:
        """Append the ids of the new words; word ``n`` has those from ``_starts[n]`` to ``_ends[n]``."""
        new, self._numbers.new = self._numbers.new, []
        known = len(self._numbers) - len(new)
        ids, total = [self._ids], len(self._ids)
        starts, ends = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        letters = np.array([word.isalpha() for word in new], bool)
        for group in (np.flatnonzero(letters), np.flatnonzero(~letters)):
            for at in range(0, len(group), 1000):
                part = group[at : at + 1000]
                found, stops = self._word_ids([new[i] for i in part])
                ids.append(found)
                starts[part] = total + np.concatenate([[0], stops[:-1]])
                ends[part] = total + stops
                total += len(found)
        if new:
            self._ids = np.concatenate(ids)
            self._starts = np.concatenate([self._starts[:known], starts])
            self._ends = np.concatenate([self._ends[:known], ends])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if len(self._numbers) > _REMEMBERED:
            self._forget()
        odd = {i for i, text in enumerate(texts) if self._NOT_BLANK.search(text)}
        number = self._numbers.__getitem__
        words = [np.fromiter(map(number, () if i in odd else text.split()), np.int64) for i, text in enumerate(texts)]
        self._learn()
        if not texts:
            return []
        every = np.concatenate(words)
        first = self._starts[every]
        sizes = self._ends[every] - first
        stops = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        ids = self._ids[np.repeat(first - stops[:-1], sizes) + np.arange(stops[-1])]
        parts = np.split(ids, stops[np.cumsum([len(w) for w in words])[:-1]])
        for i in odd:
            parts[i] = np.array(self._tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return parts


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_NAMES = [c.split()[0] for c in _PIECE.split(", ")]


class _Packer:
    """Cuts a stream of documents into sequences."""

    def __init__(self, first_sequence: int, length: int):
        self.length, self.sequence = length, first_sequence
        self.open: list[tuple] = []  # (doc_id, start, ids, doc_tokens) of the sequence being filled
        self.filled = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.sequence, offset
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.length - self.filled]
            self.open.append((doc_id, start, part, len(ids)))
            start += len(part)
            self.filled += len(part)
            if self.filled == self.length:
                yield from self._close(self.open)
                self.open, self.filled = [], 0

    def finish(self) -> Iterator[tuple]:
        """Deal what is left to sequences whose lengths are powers of two."""
        left, self.open = self.open, []
        while left:
            size, taken = 1 << (sum(len(p[2]) for p in left).bit_length() - 1), []
            while size:
                doc_id, start, ids, total = left.pop(0)
                taken.append((doc_id, start, ids[:size], total))
                if len(ids) > size:
                    left.insert(0, (doc_id, start + size, ids[size:], total))
                size -= min(size, len(ids))
            yield from self._close(taken)


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int, end: int) -> Iterator[pa.RecordBatch]:
    packer = _Packer(TaskContext.get().partitionId() << 32, length)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(_NAMES)
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=_NAMES)

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids = _tokenizer(path).encode([t or "" for t in part.column("text").to_pylist()])
            rows: list[tuple] = []
            for doc_id, own in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                rows.extend(packer.add(doc_id, np.append(own, np.uint32(end))))
            yield batch_of(rows)
    yield batch_of(list(packer.finish()))


def packed_sequences(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length`` of the piece; ``ids_crc32`` of its ids as little-endian unsigned
    32-bit integers; ``doc_tokens``, with the closing id ``end``; ``sequence_id``
    and ``offset`` in it.  Each token lies in exactly one piece, and the offsets
    of a sequence have no gaps.

    A null or empty text is its closing id alone.  Repeated rows are packed as
    often as they occur, null ids stay null, and other columns are ignored.
    The tokenizer file must be readable on all executors.  One partition holds
    an arbitrary stretch of the curve, so no group of like documents, however
    large, meets in one task.
    """
    place = F.pandas_udf(curve_places, "long")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("place", place("text"))
    ordered = ordered.repartitionByRange("place", "doc_id", F.xxhash64("text")).sortWithinPartitions("place", "doc_id", F.xxhash64("text"))
    return ordered.select("doc_id", "text").mapInArrow(lambda batches: _pack(batches, tokenizer_path, length, end), _PIECE)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; TOKENIZER_DIR names the folder of the vocabulary."""
    return packed_sequences(read_input(spark, source_dir, "documents"), default_tokenizer())
