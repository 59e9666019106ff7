"""Lines that many documents share, such as menus, notices and licence lines.

Two Bloom filters are built over the hashes of all lines: one of hashes seen at
least once, one of hashes seen at least twice.  Only lines that the second
filter suspects are shuffled, as short digests, and counted exactly.  What the
filters take wrongly for a repeat is sorted out by that count, so their size
decides how much is shuffled and never what is found.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.shingles import mix, signed
from lakemart.session import cut_lineage, read_input

DIGEST = ["h1", "h2"]
#: A second, independent hash: both together make a digest of 128 bits.
SECOND_KEY = "lakemart-lines-2"
#: Bits of a filter that are merged together.
SLICE_BITS = 1 << 20
RESULT = "doc_id long, text string, n_lines long, n_dropped long"


class SeenTwice:
    """Two Bloom filters over 64-bit hashes: seen at least once, and seen at least twice.

    Each value has two bits.  A bit goes to the second filter when it is set
    again, in the same batch, a later one or another task.
    """

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

    @staticmethod
    def places(hashes: np.ndarray, bits: int) -> np.ndarray:
        spread = mix(hashes)
        return np.concatenate([spread & np.uint64(bits - 1), (spread >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)

    def add(self, hashes: np.ndarray) -> None:
        places, counts = np.unique(self.places(hashes, self.bits), return_counts=True)
        byte, bit = places >> 3, (1 << (places & 7)).astype(np.uint8)
        again = (counts > 1) | (self.once[byte] & bit > 0)
        np.bitwise_or.at(self.twice, byte[again], bit[again])
        np.bitwise_or.at(self.once, byte, bit)

    def slices(self) -> Iterator[tuple[int, bytes, bytes]]:
        width = SLICE_BITS // 8
        for i in range(0, len(self.once), width):
            once, twice = self.once[i : i + width], self.twice[i : i + width]
            if once.any():
                yield i // width, zlib.compress(once.tobytes(), 1), zlib.compress(twice.tobytes(), 1)


def _suspected(twice: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both bits in the second filter."""
    places = SeenTwice.places(hashes, 8 * len(twice))
    held = twice[places >> 3] & (1 << (places & 7)).astype(np.uint8) > 0
    return held[: len(hashes)] & held[len(hashes) :]


def _merged(parts: pd.DataFrame) -> pd.DataFrame:
    once = twice = np.zeros(SLICE_BITS // 8, np.uint8)
    for first, second in zip(parts["once"], parts["twice"], strict=True):
        new = np.frombuffer(zlib.decompress(first), np.uint8)
        twice = twice | (once & new) | np.frombuffer(zlib.decompress(second), np.uint8)
        once = once | new
    return pd.DataFrame({"slice": parts["slice"][:1], "part": 0, "once": zlib.compress(once.tobytes(), 1), "twice": zlib.compress(twice.tobytes(), 1)})


@dataclass
class Lines:
    """The lines of a batch of documents, one after the other."""

    ids: list
    texts: list[bytes]
    document: np.ndarray
    number: np.ndarray
    keys: np.ndarray

    def hashes(self, chosen: np.ndarray, hash_key: str = "lakemart-lines-1") -> np.ndarray:
        return pd.util.hash_array(self.keys[chosen], hash_key=hash_key, categorize=False) if len(chosen) else np.zeros(0, np.uint64)


def _lines(batch: pa.RecordBatch) -> Lines:
    """A line's key is the line in lower case (A-Z only) without white space at its ends."""
    texts = [text.as_buffer().to_pybytes() if text.is_valid else b"" for text in batch.column("text")]
    # bytes.lower() and bytes.strip() know ASCII only, which is the definition
    keys = [[line.strip() for line in text.lower().split(b"\n")] for text in texts]
    sizes = np.array([len(own) for own in keys], np.int64)
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [key for own in keys for key in own]
    number = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return Lines(batch.column("doc_id").to_pylist(), texts, np.repeat(np.arange(len(texts)), sizes), number, flat)


def _long_enough(lines: Lines, min_chars: int) -> np.ndarray:
    """Lines whose keys have at least so many code points."""
    size = np.fromiter(map(len, lines.keys), np.int64, len(lines.keys))
    unsure = np.flatnonzero((size >= min_chars) & (size < 4 * min_chars)) if min_chars > 1 else []
    for i in unsure:  # only here may the bytes suffice and the code points not
        size[i] = len(lines.keys[i].decode())
    return np.flatnonzero(size >= max(min_chars, 1))


def _first_of_each(lines: Lines, chosen: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places in ``chosen`` that hold the first line of its kind in their document."""
    turn = np.lexsort((hashes, lines.document[chosen]))
    own, document = hashes[turn], lines.document[chosen][turn]
    new = np.ones(len(turn), bool)
    new[1:] = (own[1:] != own[:-1]) | (document[1:] != document[:-1])
    return np.sort(turn[new])


def _without(lines: Lines, dropped: np.ndarray) -> pa.RecordBatch:
    """The texts without the given lines, and how many lines there were and went."""
    count = len(lines.texts)
    gone = np.bincount(lines.document[dropped], minlength=count)
    texts = [text.decode() for text in lines.texts]
    ends = np.searchsorted(lines.document, np.arange(count + 1))
    stays = np.ones(len(lines.keys), bool)
    stays[dropped] = False
    for i in np.flatnonzero(gone):
        texts[i] = "\n".join(line for line, keep in zip(texts[i].split("\n"), stays[ends[i] : ends[i + 1]], strict=True) if keep)
    return pa.RecordBatch.from_arrays(
        [pa.array(lines.ids, pa.int64()), pa.array(texts, pa.string()), pa.array(np.diff(ends), pa.int64()), pa.array(gone, pa.int64())],
        names=["doc_id", "text", "n_lines", "n_dropped"],
    )


def _filter_of_repeats(docs: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The bytes of the filter of lines that are seen in two documents or more."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice(bits)
        for batch in batches:
            lines = _lines(batch)
            chosen = _long_enough(lines, min_chars)
            hashes = lines.hashes(chosen)
            seen.add(hashes[_first_of_each(lines, chosen, hashes)])
        for number, once, twice in seen.slices():
            yield pa.RecordBatch.from_pydict({"slice": [number], "once": [once], "twice": [twice]})

    shape = "slice long, part int, once binary, twice binary"
    slices = docs.mapInArrow(build, "slice long, once binary, twice binary").withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    # merged in two steps, so that no task gets a slice from every task before it
    merged = slices.groupBy("slice", "part").applyInPandas(_merged, shape).groupBy("slice").applyInPandas(_merged, shape)
    twice = np.zeros(bits // 8, np.uint8)
    for row in merged.select("slice", "twice").toLocalIterator():
        twice[row["slice"] * (SLICE_BITS // 8) :][: SLICE_BITS // 8] = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return twice


def _suspects(docs: DataFrame, twice: np.ndarray, min_chars: int, every_line: bool = False) -> DataFrame:
    """``(doc_id, content, number, h1, h2)`` of suspected lines.

    One line of each kind in a document, or ``every_line`` with a digest of the
    whole text as ``content``.
    """
    packed = zlib.compress(twice.tobytes(), 1)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.frombuffer(zlib.decompress(packed), np.uint8)
        for batch in batches:
            lines = _lines(batch)
            chosen = _long_enough(lines, min_chars)
            hashes = lines.hashes(chosen)
            places = np.flatnonzero(_suspected(held, hashes))
            if not every_line:
                places = places[_first_of_each(lines, chosen[places], hashes[places])]
            chosen, hashes = chosen[places], hashes[places]
            content = [hashlib.md5(text).hexdigest() if every_line else None for text in lines.texts]
            found = {"doc_id": lines.ids, "content": content}
            own = [pa.array([values[i] for i in lines.document[chosen]], kind) for values, kind in zip(found.values(), (pa.int64(), pa.string()), strict=True)]
            rest = [lines.number[chosen], signed(hashes), signed(lines.hashes(chosen, SECOND_KEY))]
            yield pa.RecordBatch.from_arrays([*own, *map(pa.array, rest)], names=[*found, "number", *DIGEST])

    return docs.mapInArrow(find, "doc_id long, content string, number long, h1 long, h2 long")


def _drop_known(docs: DataFrame, repeats: DataFrame, keep_first: bool) -> DataFrame:
    """Drop repeated lines whose digests every task gets."""
    rows = repeats.select(*DIGEST, "first.*").toPandas().sort_values(DIGEST, ignore_index=True)
    h1, h2 = (rows[name].to_numpy(np.int64) for name in DIGEST)
    first = [(None if pd.isna(doc) else int(doc), line) for doc, line in zip(rows["doc_id"].astype("Int64"), rows["number"], strict=True)]
    most = int(np.unique(h1, return_counts=True)[1].max(initial=0))  # digests with one first half, hardly ever over 1

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _lines(batch)
            hashes = signed(lines.hashes(np.arange(len(lines.keys))))
            place = np.searchsorted(h1, hashes)
            chosen = np.flatnonzero(np.append(h1, 0)[place] == hashes)
            second, dropped = signed(lines.hashes(chosen, SECOND_KEY)), []
            for row in (place[chosen] + step for step in range(most)):
                inside = np.minimum(row, len(h1) - 1)
                same = np.flatnonzero((row < len(h1)) & (h1[inside] == hashes[chosen]) & (h2[inside] == second))
                if keep_first:
                    same = [i for i in same if first[row[i]] != (lines.ids[lines.document[chosen[i]]], lines.number[chosen[i]])]
                dropped.append(chosen[same])
            yield _without(lines, np.concatenate([np.zeros(0, np.int64), *dropped]))

    return docs.mapInArrow(drop, RESULT)


def _drop_by_join(docs: DataFrame, suspects: DataFrame, repeats: DataFrame, keep_first: bool) -> DataFrame:
    """Drop repeated lines by a shuffle: every document meets the numbers of its own."""
    lines = suspects.join(repeats, DIGEST)
    if keep_first:
        lines = lines.where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("number") == F.col("first.number"))))
    # rows that are equal in id and text lose the same lines
    gone = lines.groupBy(F.col("doc_id").alias("own_id"), "content").agg(F.collect_set("number").alias("gone"))
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.md5(F.coalesce("text", F.lit("")).cast("binary")) == F.col("content"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _lines(batch)
            starts = np.searchsorted(lines.document, np.arange(len(lines.texts)))
            dropped = [start + number for start, numbers in zip(starts, batch.column("gone").to_pylist(), strict=True) for number in numbers or ()]
            yield _without(lines, np.array(dropped, np.int64))

    return docs.join(gone, same, "left").select("doc_id", "text", "gone").mapInArrow(cut, RESULT)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, broadcast_lines: int = 1_000_000, most_bits: int = 1 << 29
) -> DataFrame:
    r"""``(doc_id, text, n_lines, n_dropped)`` for each row of ``docs`` (doc_id long, text string).

    Texts are split at ``\n``.  Lines are compared in lower case (A-Z only) and
    without ASCII white space at their ends.  A line of at least ``min_chars`` code
    points that at least ``min_docs`` (two or more) rows hold is dropped wherever it
    stands; with ``keep_first`` its first line in the document with the smallest id
    stays (a null id comes first, and rows that share the id all keep it).  The
    other lines keep their text and order.

    A null or empty text is one empty line, and an empty line always stays.  Every
    row counts as a document of its own, repeated ids and rows too.  Other columns
    are ignored; no rows give no rows.

    The filters get 16 bits a line, but no more than ``most_bits`` (64 MB each);
    beyond that more lines are suspected and shuffled.  Up to ``broadcast_lines``
    repeated lines are sent to all tasks as digests; if there are more, documents
    are joined with them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_lines = docs.agg(F.sum(F.length("text") - F.length(F.translate("text", "\n", "")) + 1)).first()[0] or 0
    bits = min(most_bits, max(SLICE_BITS, 1 << (16 * n_lines).bit_length()))
    twice = _filter_of_repeats(docs, bits, min_chars)
    order = F.struct("doc_id", "number")
    first = F.min(F.struct("doc_id", "number")).alias("first")
    counted = _suspects(docs, twice, min_chars).groupBy(*DIGEST).agg(F.count("*").alias("n_docs"), first)
    repeats = cut_lineage(counted.where(F.col("n_docs") >= min_docs).select(*DIGEST, "first"))
    if repeats.count() <= broadcast_lines:
        return _drop_known(docs, repeats, keep_first)
    return _drop_by_join(docs, _suspects(docs, twice, min_chars, every_line=True), repeats, keep_first)


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that ten or more of them share, as counts and a digest."""
    kept = drop_repeated_lines(read_input(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
