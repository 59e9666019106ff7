"""Removal of passages that repeat across documents, exactly or nearly.

A passage repeats if an earlier document holds the same ``min_words`` words in a
row, or as many that share most of their word shingles.  Such a pair has an
unbroken run of words in common, however the changes lie.  So short units are
cut by content first: of all runs of ``UNIT`` words, those with the smallest
hash among their neighbours.  Equal runs give equal units wherever they stand,
and only the words around units that several documents hold are looked at.

Exact repeats are windows of ``min_words`` words, and the first document that
holds a window keeps it.  Consecutive windows with the same smallest run are a
group.  Equal groups are settled by one hash; only where groups with the same
run differ, as at a passage's ends, are their windows compared one by one.

Of the windows left, near copies are found by what surrounds their difference.  At
50 words and similarity 0.8 there is room for one gap only: a word that is changed,
added or missing.  Both copies have the same words before and after it, so a hash
of these leads to the first document that holds them, and no two documents have to
be compared.  Only where the threshold leaves room for several gaps, MinHash bands
name the windows that may be near copies, and the shingles they share decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components
from lakemart.llm.joins import keep_matching, sized
from lakemart.llm.shingles import U64, mix, shingle_hashes, signed, word_hashes, words
from lakemart.session import cut_lineage, read_input, stored

UNIT, SHINGLE = 12, 5
#: Of windows at similarity 0.8, eight bands of three rows find 99.7 %; longer passages hold several.
BANDS, ROWS = 8, 3
#: Texts and pairs that a Python worker holds at a time.
_TEXTS, _PAIRS = 500, 2000
_PLACE = "doc_id long, doc_key long"
#: Words by which a copy may be longer or shorter than the passage.  A gap's length may also be as far below zero: in
#: "a | b" and "a | c | b", the bar belongs to the words before the gap and to those after it.
_SHIFT = 2
_FACTOR = 0x9E3779B97F4A7C15


def _running(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def unbroken_run(min_words: int, similarity: float) -> int:
    """The words in a row that two similar passages of ``min_words`` or more have in common at least.

    A changed, added or missing word costs four shingles or more, and splits the
    shared words once.
    """
    least = min_words
    for shingles in range(min_words - SHINGLE + 1, 8 * min_words):
        lost = _lost(shingles, similarity)
        least = min(least, -((lost - shingles) // (lost // (SHINGLE - 1) + 1)) + SHINGLE - 1)
    return least


def _lost(shingles: int, similarity: float) -> int:
    """The shingles that a passage may have for itself, of so many."""
    return int(shingles * (1 - similarity) / (1 + similarity) + 1e-9)


def _units(hashes: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """(first words, content ids) of a text's units: one at least in every ``neighbours`` consecutive runs."""
    if len(hashes) < UNIT:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    content = shingle_hashes(hashes, UNIT)
    width = min(neighbours, len(content))
    least = _running(content, width, np.minimum)
    edge = np.zeros(width - 1, U64)
    taken = _running(np.concatenate([edge, least, edge]), width, np.maximum) == content
    first = np.flatnonzero(taken)
    return first, signed(content[first])


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _index(batches: Iterator[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """A row per text: (doc_id, doc_key, nodes), with the content ids of its units."""
    for batch in _parts(batches, _TEXTS):
        nodes = [np.unique(_units(word_hashes(words(t)), neighbours)[1]) for t in batch.column("text").to_pylist()]
        yield pa.record_batch([batch.column("doc_id"), batch.column("doc_key"), pa.array(nodes, pa.list_(pa.int64()))], names=["doc_id", "doc_key", "nodes"])


def _room(units: np.ndarray, reach: int, size: int, gaps: int) -> np.ndarray:
    """A row for each of ``gaps`` lengths from ``-_SHIFT``, with a flag per word: whether a near copy can have its gap there.

    ``units`` tells of each stretch of ``reach`` words whether it holds a shared
    unit.  One without cannot be in both copies, so it ends the words they share.
    """
    n = len(units) + reach - 1
    place = np.arange(n + gaps)
    bad = np.ones(n + gaps, bool)
    bad[: len(units)] = ~units
    bad[len(units) : n] = False
    begin = np.concatenate([np.zeros(reach, np.int64), np.maximum.accumulate(np.where(bad, place + 1, 0))])[:n]
    end = np.minimum(np.minimum.accumulate(np.where(bad, place, n)[::-1])[::-1] + reach - 1, n)
    behind = np.maximum(place[:n] + np.arange(-_SHIFT, gaps - _SHIFT)[:, None], 0)
    after = end[behind] - behind
    return (after >= SHINGLE) & (place[:n] - begin >= SHINGLE) & (after + place[:n] - begin >= size - gaps + 2 * _SHIFT + 1)


def _regions(batches: Iterator[pa.RecordBatch], neighbours: int, size: int, gaps: int) -> Iterator[pa.RecordBatch]:
    """The words within a window's reach of shared units: (doc_id, doc_key, doc, at, words, full, room), four bytes of hash a word.

    ``full`` has a bit per window: whether all the units that a copy of it would
    share are shared.  No other window can be an exact repeat.  ``room`` has the
    bits of ``_room``.
    """
    names = ["doc_id", "doc_key", "doc", "at", "words", "full", "room"]
    for batch in _parts(batches, _TEXTS):
        rows = []
        for doc_id, doc_key, doc, text, nodes in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_key", "doc", "text", "nodes")), strict=True):
            hashes = word_hashes(words(text))
            first, content = _units(hashes, neighbours)
            first = first[np.isin(content, nodes)]
            edges = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(edges, np.maximum(first + UNIT - size - _SHIFT, 0), 1)
            np.add.at(edges, np.minimum(first + size + _SHIFT, len(hashes)), -1)
            near = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
            short = hashes.astype(np.uint32)
            if not len(first) or len(hashes) < size:
                continue
            held = np.zeros(len(hashes) - UNIT + 1, bool)
            held[first] = True
            held = _running(held, neighbours, np.maximum)
            full = _running(held, size - UNIT - neighbours + 2, np.minimum)
            room = _room(held, neighbours + UNIT - 1, size, gaps) if gaps else np.zeros((0, len(hashes)), bool)
            for start, stop in np.flatnonzero(near[1:] != near[:-1]).reshape(-1, 2):
                if stop - start >= size:
                    bits = [np.packbits(flags).tobytes() for flags in (full[start : stop - size + 1], room[:, start:stop])]
                    rows.append((doc_id, doc_key, doc, int(start), short[start:stop].tobytes(), *bits))
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive windows that can be exact repeats and have one smallest run of ``UNIT`` words.

    (doc_id, doc_key, start, n, run, content): the first window, their number, the
    run's hash and that of all their words.  Equal windows have the same run.
    """
    names = ["doc_id", "doc_key", "start", "n", "run", "content"]
    for batch in batches:
        parts = []
        for doc_id, doc_key, at, data, full in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_key", "at", "words", "full")), strict=True):
            hashes = np.frombuffer(data, np.uint32).astype(U64)
            least = _running(shingle_hashes(hashes, UNIT), size - UNIT + 1, np.minimum)
            held = np.unpackbits(np.frombuffer(full, np.uint8), count=len(least)).astype(bool)
            place = np.flatnonzero(held)
            if not len(place):
                continue
            run = least[place]
            first = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (np.diff(place) > 1)]))
            n = np.diff(np.append(first, len(place)))
            order = (np.arange(len(place)) - np.repeat(first, n)).astype(U64) * U64(2) + U64(1)
            content = mix(np.add.reduceat(shingle_hashes(hashes, size)[place] * order, first))
            parts.append((doc_id, doc_key, place[first] + at, n, signed(run[first]), signed(content)))
        if parts:
            doc_ids, doc_keys, *rest = zip(*parts, strict=True)
            many = [len(start) for start in rest[0]]
            ids = pa.array(doc_ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(many)), many)))
            columns = [ids, pa.array(np.repeat(np.array(doc_keys, np.int64), many)), *(pa.array(np.concatenate(c), pa.int64()) for c in rest)]
            yield pa.record_batch(columns, names=names)


def _windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row per window of the groups in ``open``: (doc_id, doc_key, start, window, content).

    ``window`` is its hash; ``content`` names the group in its first window's row.
    """
    for batch in batches:
        for doc_id, doc_key, at, data, groups in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_key", "at", "words", "open")), strict=True):
            found = shingle_hashes(np.frombuffer(data, np.uint32).astype(U64), size)
            own = [g for g in groups if at <= g["start"] < at + len(found)]
            if not own:
                continue
            start = np.concatenate([np.arange(g["start"], g["start"] + g["n"]) for g in own])
            content = [c for g in own for c in [g["content"], *[None] * (g["n"] - 1)]]
            yield pa.record_batch(
                [
                    pa.array([doc_id] * len(start), pa.int64()),
                    pa.array(np.full(len(start), doc_key)),
                    pa.array(start),
                    pa.array(signed(found[start - at])),
                    pa.array(content, pa.int64()),
                ],
                names=["doc_id", "doc_key", "start", "window", "content"],
            )


def _left(n: int, at: int, gone: list[dict] | None, size: int) -> np.ndarray:
    """Which of a region's ``n`` windows are no exact repeats."""
    left = np.ones(n, bool)
    for span in gone or []:
        left[max(span["start_word"] - at, 0) : max(span["start_word"] + span["n_words"] - size + 1 - at, 0)] = False
    return left


def _around(data: bytes) -> Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes two stretches of a region, given the first word and the end of each."""
    hashes = mix(np.frombuffer(data, np.uint32).astype(U64) + U64(1))
    # a stretch's hash is a difference of running sums, divided by the power at its first word
    power, inverse = (np.cumprod(np.append(U64(1), np.full(len(hashes), U64(f)))) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    total = np.append(U64(0), np.cumsum(hashes * power[:-1]))

    def both(start: np.ndarray, stop: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(mix((total[stop] - total[start]) * inverse[start]) + (total[end] - total[begin]) * inverse[begin])

    return both


def _open_room(n: int, at: int, room: bytes, gone: list[dict] | None, size: int, gaps: int) -> np.ndarray:
    """``_room`` of a region of ``n`` words, without gaps in exact repeats: a window over the gap or right beside it is left."""
    left = np.append(0, np.cumsum(_left(n - size + 1, at, gone, size)))
    word = np.arange(n)
    near = left[np.clip(word + 1, 0, n - size + 1)] > left[np.clip(word - size - _SHIFT, 0, n - size + 1)]
    return np.unpackbits(np.frombuffer(room, np.uint8), count=gaps * n).reshape(gaps, n).astype(bool) & near


def _edges(batches: Iterator[pa.RecordBatch], size: int, gaps: int) -> Iterator[pa.RecordBatch]:
    """The shingles that may stand next to a gap: (doc, at, found), a row per region.

    ``found`` has each one's place in the region, its hash, and the words before and after it.
    """
    for batch in batches:
        for doc, at, data, room, gone in zip(*(batch.column(c).to_pylist() for c in ("doc", "at", "words", "room", "gone")), strict=True):
            words = np.frombuffer(data, np.int32)
            n = len(words)
            places = _open_room(n, at, room, gone, size, gaps)
            beside = np.zeros(n + gaps, bool)
            beside[_SHIFT : n - SHINGLE + _SHIFT] = places.any(axis=0)[SHINGLE:]
            for row in range(gaps):
                beside[row : row + n] |= places[row]
            place = np.flatnonzero(beside[_SHIFT : n - SHINGLE + 1 + _SHIFT])
            if not len(place):
                continue
            key = shingle_hashes(words.view(np.uint32).astype(U64), SHINGLE)[place]
            ends = np.concatenate([[0], words, [0]]).astype(np.int32)
            columns = [pa.array(place.astype(np.int32)), pa.array(signed(key)), pa.array(ends[place]), pa.array(ends[place + SHINGLE + 1])]
            found = pa.StructArray.from_arrays(columns, ["place", "key", "before", "after"])
            yield pa.record_batch(
                [pa.array([doc], pa.int64()), pa.array([at], pa.int32()), pa.ListArray.from_arrays([0, len(found)], found)],
                names=["doc", "at", "found"],
            )


def _gaps(batches: Iterator[pa.RecordBatch], size: int, gaps: int) -> Iterator[pa.RecordBatch]:
    """The gaps between shingles that have other neighbours elsewhere: (doc, at, place, key, text).

    One side of a gap has half of a window's words at least.  ``key`` is the hash
    of so many on that side and of the shingle on the other, and ``text`` that of
    the words in the gap.  ``place`` is made of word, length and side.
    """
    half = (size - gaps + 2 * _SHIFT + 2) // 2
    for batch in batches:
        for doc, at, data, room, gone, edges in zip(*(batch.column(c).to_pylist() for c in ("doc", "at", "words", "room", "gone", "edges")), strict=True):
            n = len(data) // 4
            place, kind = np.divmod(np.array(edges, np.int64), 4)
            begins, ends = np.zeros(n + gaps, bool), np.zeros(n + gaps, bool)
            begins[place[kind & 1 > 0] + SHINGLE] = True
            ends[place[kind & 2 > 0] + _SHIFT] = True
            fits = _open_room(n, at, room, gone, size, gaps) & begins[:n] & np.stack([ends[row : row + n] for row in range(gaps)])
            row, word = np.nonzero(fits)
            if not len(word):
                continue
            both = _around(data)
            for side, (before, after) in enumerate(((half, SHINGLE), (SHINGLE, half))):
                inside = (word >= before) & (word + row - _SHIFT + after <= n)
                start, length = word[inside], row[inside]
                stop = start + length - _SHIFT
                key = both(start - before, start, stop, stop + after) ^ U64(side)
                # amid words that go round and round, gaps of several lengths look the same; the copy shows where these words end
                _, same, times = np.unique(mix(key + start.astype(U64)), return_inverse=True, return_counts=True)
                single = times[same] == 1
                start, length, stop, key = (c[single] for c in (start, length, stop, key))
                text = (both(start, stop, stop, stop) >> U64(32)).astype(np.uint32).view(np.int32)
                columns = [pa.array(np.full(len(stop), doc)), pa.array(np.full(len(stop), at, np.int32))]
                columns += [pa.array(((start * 2 + side) * gaps + length).astype(np.int32)), pa.array(signed(key)), pa.array(text)]
                yield pa.record_batch(columns, names=["doc", "at", "place", "key", "text"])


def _surroundings(batches: Iterator[pa.RecordBatch], size: int, gaps: int) -> Iterator[pa.RecordBatch]:
    """The words around the gaps in ``open``: (doc, start, key, other).

    A window that begins at ``start`` has a copy where ``key``, the hash of its
    words but for the gap, comes with another gap.  ``other`` marks what may be
    that copy; without a ``start``, it is nothing else.
    """
    names = ["doc", "start", "key", "other"]
    half = (size - gaps + 2 * _SHIFT + 2) // 2
    for batch in batches:
        for doc, at, data, gone, places in zip(*(batch.column(c).to_pylist() for c in ("doc", "at", "words", "gone", "open")), strict=True):
            n = len(data) // 4
            left = _left(n - size + 1, at, gone, size)
            some = np.append(0, np.cumsum(left))
            both = _around(data)
            places, role = np.divmod(np.array(places, np.int64), 4)
            places, length = np.divmod(places, gaps)
            (word, side), length = np.divmod(places, 2), length - _SHIFT
            for own, long in ((own, long) for own in range(-_SHIFT, gaps - 2 * _SHIFT) for long in (0, 1)):
                # windows whose own gap has this length, and copies whose gap is at most two words longer or shorter
                fits = (abs(length - own) <= _SHIFT) & (side == long)
                before = np.arange(SHINGLE, size - own - half + 1) if long else np.arange(half, size - own - SHINGLE + 1)
                middle, gap, may = (np.repeat(c[fits], len(before)) for c in (word, length, role))
                start = middle - np.tile(before, fits.sum())
                end = start + size - own + gap
                inside = (start >= 0) & (end <= n)
                middle, gap, may, start, end = (c[inside] for c in (middle, gap, may, start, end))
                window = (gap == own) & (may & 1 > 0)
                window[window] = left[start[window]]
                near = some[np.clip(end - size + _SHIFT, 0, len(left))] > some[np.clip(start - 1, 0, len(left))]
                other = near & ((gap != own) | (own > 0)) & (may & 2 > 0)
                key = both(start, middle, middle + gap, end)
                # one row is enough for what a document repeats within itself
                alone = np.flatnonzero(other & ~window)
                used = np.concatenate([np.flatnonzero(window), alone[np.unique(key[alone], return_index=True)[1]]])
                start, key, window, other = (c[used] for c in (start, key, window, other))
                columns = [
                    pa.array(np.full(len(start), doc)),
                    pa.array(start + at, mask=~window),
                    pa.array(signed(key)),
                    pa.array(other),
                ]
                yield pa.record_batch(columns, names=names)


def _bands(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """MinHash keys of all windows that are no exact repeats: (doc_id, doc_key, at, found), a row per region.

    Consecutive windows mostly have one key, which ``found`` names once, with the
    place in the region of a shingle that all these windows hold.
    """
    odd = np.random.default_rng(0).integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
    width = size - SHINGLE + 1
    for batch in batches:
        for doc_id, doc_key, at, data, gone in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_key", "at", "words", "gone")), strict=True):
            shingles = shingle_hashes(np.frombuffer(data, np.uint32).astype(U64), SHINGLE)
            left = _left(len(shingles) - width + 1, at, gone, size)
            if not left.any():
                continue
            shingles = (shingles >> U64(32)).astype(np.uint32)
            places, keys = [], []
            for band in range(BANDS):
                key = np.full(len(left), U64(band + 1))
                for row in range(ROWS):
                    hashed = shingles * odd[band * ROWS + row]
                    key = key * U64(0x9E3779B97F4A7C15) + _running(hashed, width, np.minimum)
                new = left.copy()
                new[1:] &= (key[1:] != key[:-1]) | ~left[:-1]
                start = np.flatnonzero(new)
                places.append(start + np.lib.stride_tricks.sliding_window_view(hashed, width)[start].argmin(axis=1))
                keys.append(mix(key[start]))
            found = pa.StructArray.from_arrays([pa.array(signed(np.concatenate(keys))), pa.array(np.concatenate(places).astype(np.int32))], ["key", "pos"])
            yield pa.record_batch(
                [pa.array([doc_id], pa.int64()), pa.array([doc_key], pa.int64()), pa.array([at], pa.int32()), pa.ListArray.from_arrays([0, len(found)], found)],
                names=["doc_id", "doc_key", "at", "found"],
            )


def _compare(batches: Iterator[pa.RecordBatch], size: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """The stretch around a shared shingle whose windows are similar to the other text's, if there is one.

    A shingle counts as shared if the other text has it at most two words from
    the same place.  Windows begin and end with shared ones, so that no words
    next to a copy are taken for a part of it.
    """
    width = size - SHINGLE + 1
    for batch in _parts(batches, _PAIRS):
        sides = []
        for side, filler in (("x", 1 << 40), ("y", 1 << 41)):
            filled = np.tile(np.arange(filler, filler + 2 * size - SHINGLE, dtype=U64), (batch.num_rows, 1))
            for row, data, pos in zip(filled, batch.column(f"{side}_words").to_pylist(), batch.column(f"{side}_pos").to_pylist(), strict=True):
                lead = max(width - 1 - pos, 0)
                row[lead : lead + len(data) // 4] = np.frombuffer(data, np.uint32)
            total = np.zeros((len(filled), filled.shape[1] - SHINGLE + 1), U64)
            for i in range(SHINGLE):
                total = total * U64(0x9E3779B97F4A7C15) + filled[:, i : i + total.shape[1]]
            sides.append(total)
        own, other = sides
        same = own == other
        for shift in (1, 2):
            same[:, shift:] |= own[:, shift:] == other[:, :-shift]
            same[:, :-shift] |= own[:, :-shift] == other[:, shift:]
        total = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1)
        common = total[:, width:] - total[:, :-width]
        alike = (common >= similarity * (2 * width - common) - 1e-9) & same[:, : common.shape[1]] & same[:, width - 1 :]
        found = alike.any(axis=1)
        origin = np.asarray(batch.column("x_at")).astype(np.int64) + np.asarray(batch.column("x_pos")) - (width - 1)
        start = origin + alike.argmax(axis=1)
        stop = origin + alike.shape[1] - 1 - alike[:, ::-1].argmax(axis=1) + size
        out = batch.select(["x_doc_id", "x_doc_key", "x_at", "x_pos", "y_doc_id"])
        yield out.append_column("start", pa.array(start)).append_column("stop", pa.array(stop)).filter(pa.array(found))


def _keyed(docs: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    return docs.withColumns({"doc_id": doc_id, "doc_key": F.xxhash64(doc_id, "text")})


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` several documents hold.  Only keys are dealt out to find them, as most have one holder."""
    held = rows.select(key, "doc_key").groupBy(key).agg(F.min("doc_key").alias("low"), F.max("doc_key").alias("high"))
    return keep_matching(rows, cut_lineage(held.where("low < high").select(key)), key)


def _with_gone(regions: DataFrame, exact: DataFrame) -> DataFrame:
    """The regions with ``gone``, the exact repeats in their document."""
    gone = exact.groupBy("doc_key").agg(F.collect_list(F.struct("start_word", "n_words")).alias("gone"))
    return regions.join(sized(gone, 50_000), "doc_key", "left")


def _in_order(docs: DataFrame) -> DataFrame:
    """``(doc_id, doc_key, doc)``: each document once, with a number that grows with its id and key; null ids come first.

    Where the first holder of some words is wanted, one number is compared instead of two columns.
    """
    ranked = docs.select("doc_id", "doc_key").distinct().sort("doc_id", "doc_key")
    return stored(ranked.withColumn("doc", F.monotonically_increasing_id()), "passage-order")


def _copies_with_a_gap(regions: DataFrame, order: DataFrame, exact: DataFrame, size: int, gaps: int) -> DataFrame:
    """``(doc_key, doc_id, start, stop, kept_doc_id)``: windows that an earlier document holds but for one gap.

    First the shingles that have other neighbours elsewhere tell where gaps can be,
    then half a window's words beside each.  For the few that are left, all the
    words around them lead to the first document that has these.
    """
    regions = _with_gone(regions, exact)
    place = ["doc", "at"]
    edges = "doc long, at int, found array<struct<place: int, key: long, before: int, after: int>>"
    edges = stored(regions.mapInArrow(lambda b: _edges(b, size, gaps), edges), "passage-edges").select(*place, F.inline("found"))
    differ = edges.groupBy("key").agg(*[pick(c).alias(f"{pick.__name__}_{c}") for c in ("before", "after") for pick in (F.min, F.max)])
    differ = differ.selectExpr("key", "int(min_after < max_after) + 2 * int(min_before < max_before) as kind").where("kind > 0")
    edges = edges.select(*place, "place", "key").join(sized(cut_lineage(differ)), "key")
    edges = stored(edges.groupBy(place).agg(F.collect_list(F.expr("place * 4 + kind")).alias("edges")), "passage-open-edges")
    found = regions.join(edges, place).mapInArrow(lambda b: _gaps(b, size, gaps), "doc long, at int, place int, key long, text int")
    found = stored(found, "passage-gaps").withColumn("short", F.col("place") % gaps < gaps - _SHIFT)
    # a gap of a copy needs another one in an earlier document, and that one a later copy
    differ = found.groupBy("key").agg(F.min("text").alias("low"), F.max("text").alias("high"), F.min("doc").alias("first"), F.max(F.expr("if(short, doc, null)")).alias("last"))
    differ = cut_lineage(differ.where("low < high and first < last").select("key", "first", "last"))
    places = found.join(sized(differ, 200_000), "key").withColumn("role", F.expr("int(short and first < doc) + 2 * int(doc < last)"))
    places = places.where("role > 0").groupBy(place).agg(F.collect_set(F.expr("place * 4 + role")).alias("open"))
    around = regions.join(stored(places, "passage-open-gaps"), place)
    around = around.mapInArrow(lambda b: _surroundings(b, size, gaps), "doc long, start long, key long, other boolean")
    around = stored(around, "passage-surroundings")
    first = around.where("other").groupBy("key").agg(F.min("doc").alias("kept"))
    copies = around.where("start is not null").join(first, "key").where("kept < doc")
    named = sized(order)
    copies = copies.join(named, "doc").join(named.select(F.col("doc").alias("kept"), F.col("doc_id").alias("kept_doc_id")), "kept")
    return copies.select("doc_key", "doc_id", "start", (F.col("start") + size).alias("stop"), "kept_doc_id")


def _near_copies(regions: DataFrame, exact: DataFrame, size: int, similarity: float) -> DataFrame:
    """``(doc_key, doc_id, start, stop, kept_doc_id)``: stretches similar to one of an earlier document.

    All members of a band's bucket are compared with its first one.  Those that
    are not similar to it are compared with all earlier members as well.
    """
    place = ["doc_id", "doc_key", "at", "pos"]
    banded = _with_gone(regions, exact).mapInArrow(
        lambda b: _bands(b, size), f"{_PLACE}, at int, found array<struct<key: long, pos: int>>"
    )
    banded = stored(banded, "passage-bands").select("doc_id", "doc_key", "at", F.inline("found"))
    banded = stored(_shared(banded, "key").select("key", F.struct(*place).alias("x")), "passage-shared-bands")
    members = banded.join(banded.groupBy("key").agg(F.min("x").alias("y")), "key").where("x.doc_key != y.doc_key")
    members = stored(members, "passage-members")

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(*[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "xy" for c in place]).distinct()
        reach = size - SHINGLE
        for side in "xy":
            pos = F.col(f"{side}_pos")
            begin = F.greatest(pos - reach, F.lit(0))
            own = regions.select(F.col("doc_key").alias(f"{side}_doc_key"), F.col("at").alias(f"{side}_at"), "words")
            pairs = pairs.join(own, [f"{side}_doc_key", f"{side}_at"])
            pairs = pairs.withColumn(f"{side}_words", F.substring("words", begin * 4 + 1, (pos + size - begin) * 4)).drop("words")
        schema = "x_doc_id long, x_doc_key long, x_at int, x_pos int, y_doc_id long, start long, stop long"
        return cut_lineage(pairs.mapInArrow(lambda b: _compare(b, size, similarity), schema))

    first = similar(members)
    settled = first.select(F.col("x_doc_key").alias("k"), F.col("x_at").alias("a"), F.col("x_pos").alias("p")).distinct()
    rest = members.join(settled, F.expr("x.doc_key = k and x.at = a and x.pos = p"), "left_anti")
    earlier = members.select("key", F.col("x").alias("z"))
    more = similar(rest.join(earlier, "key").where("z < x and z.doc_key != x.doc_key").select("x", F.col("z").alias("y")))
    return first.union(more).select(
        F.col("x_doc_key").alias("doc_key"), F.col("x_doc_id").alias("doc_id"), "start", "stop", F.col("y_doc_id").alias("kept_doc_id")
    )


def _passages(spans: DataFrame) -> DataFrame:
    """Spans of one document that touch become one; their number is bounded by the document's length."""
    spans = spans.groupBy("doc_key", "doc_id", "start").agg(F.max("stop").alias("stop"), F.min("kept_doc_id").alias("kept_doc_id"))
    spans = spans.groupBy("doc_key", "doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop", "kept_doc_id"))).alias("spans"))
    return spans.mapInArrow(_merge, "doc_key long, doc_id long, start_word long, n_words long, kept_doc_id long")


def _settled_groups(regions: DataFrame, size: int) -> DataFrame:
    """The groups of windows whose run several documents hold, each with ``kept``, the first document with an equal one.

    ``mixed`` tells whether other groups have the same run, and so may have some of the windows.
    """
    groups = stored(regions.mapInArrow(lambda b: _groups(b, size), f"{_PLACE}, start long, n long, run long, content long"), "passage-groups")
    runs = groups.groupBy("run").agg(*[pick(c).alias(f"{pick.__name__}_{c}") for c in ("doc_key", "content") for pick in (F.min, F.max)])
    runs = runs.where("min_doc_key < max_doc_key").select("run", F.expr("min_content < max_content").alias("mixed"))
    shared = stored(groups.join(runs, "run").drop("run"), "passage-shared-groups")
    return shared.join(shared.groupBy("content").agg(F.min(F.struct("doc_id", "doc_key")).alias("kept")), "content")


def _exact_copies(regions: DataFrame, size: int) -> DataFrame:
    """``(doc_key, doc_id, start, stop, kept_doc_id)``: stretches whose windows an earlier document holds as well."""
    groups = stored(_settled_groups(regions, size), "passage-settled-groups")
    mixed = groups.where("mixed and doc_key = kept.doc_key")
    mixed = mixed.groupBy("doc_key").agg(F.collect_list(F.struct("start", "n", "content")).alias("open"))
    windows = regions.join(mixed, "doc_key").mapInArrow(lambda b: _windows(b, size), f"{_PLACE}, start long, window long, content long")
    windows = stored(windows, "passage-windows")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "doc_key")).alias("kept"))
    windows = stored(windows.join(first, "window").where("doc_key != kept.doc_key"), "passage-shared-windows")
    # a group's first window may stay in a document before the first one with an equal group
    before = windows.where("content is not null").groupBy("content").agg(F.min("kept").alias("before"))
    later = groups.where("doc_key != kept.doc_key").join(sized(before), "content", "left")
    later = later.select("doc_key", "doc_id", "start", (F.col("start") + F.col("n") - 1 + size).alias("stop"), F.coalesce("before", "kept")["doc_id"].alias("kept_doc_id"))
    single = windows.select("doc_key", "doc_id", "start", (F.col("start") + size).alias("stop"), F.col("kept.doc_id").alias("kept_doc_id"))
    return later.union(single)


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``(doc_key, doc_id, start_word, n_words, kept_doc_id)`` per passage to remove.

    ``docs`` has doc_id (long) and text (string); other columns are ignored.
    ``doc_key`` names the row by its id and text, ``start_word`` counts words
    from 0, and ``kept_doc_id`` is the document in which the passage stays: the
    smallest id that holds it.

    Only repeats across documents count; what one document repeats within itself
    stays.  Repeated rows with one id and text are one document.  Texts under
    ``min_words`` words, empty and null texts have no passages.  A document with
    a null id is compared like any other, and counts as the first in order.
    """
    docs = _keyed(docs).select("doc_key", "doc_id", "text")
    neighbours = unbroken_run(min_words, similarity) - UNIT + 1
    if neighbours < 1:
        raise ValueError(f"passages of {min_words} words at similarity {similarity} need not share {UNIT} words in a row")
    # each gap costs a shingle less than the words of one, and one more for every word in it
    lost = _lost(min_words - SHINGLE + 1, similarity) - (SHINGLE - 1)
    gaps = lost + 1 + 2 * _SHIFT if 0 <= lost < SHINGLE - 1 else 0
    index = stored(docs.mapInArrow(lambda b: _index(b, neighbours), f"{_PLACE}, nodes array<long>"), "passage-units")
    units = index.select("doc_key", F.explode("nodes").alias("node"))
    marked = stored(_shared(units, "node").groupBy("doc_key").agg(F.collect_set("node").alias("nodes")), "passage-shared-units")
    order = _in_order(keep_matching(index, marked, "doc_key"))
    regions = docs.join(sized(order.select("doc_key", "doc")), "doc_key").join(sized(marked, 50_000), "doc_key")
    regions = regions.mapInArrow(lambda b: _regions(b, neighbours, min_words, gaps), f"{_PLACE}, doc long, at int, words binary, full binary, room binary")
    regions = stored(regions.dropDuplicates(["doc_key", "at"]), "passage-regions")

    exact = cut_lineage(_passages(_exact_copies(regions, min_words)))
    near = _copies_with_a_gap(regions, order, exact, min_words, gaps) if gaps else _near_copies(regions, exact, min_words, similarity)
    whole = exact.select("doc_key", "doc_id", F.col("start_word").alias("start"), (F.col("start_word") + F.col("n_words")).alias("stop"), "kept_doc_id")
    return _passages(whole.union(near))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per unbroken stretch of a document's spans, which are sorted by their start."""
    for batch in batches:
        lists = batch.column("spans")
        row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        spans = lists.flatten()
        start, stop = (spans.field(name).to_numpy(zero_copy_only=False) for name in ("start", "stop"))
        # a document's places come after all of those before it, so that no stretch runs on into the next one
        reach = np.maximum.accumulate(stop + (row << 40))
        new = np.ones(len(row), bool)
        new[1:] = (start + (row << 40))[1:] > reach[:-1]
        new[1:] |= row[1:] != row[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        size = reach[last] - (row[first] << 40) - start[first]
        columns = [batch.column(c).take(pa.array(row[first])) for c in ("doc_key", "doc_id")]
        columns += [pa.array(start[first], pa.int64()), pa.array(size, pa.int64()), spans.field("kept_doc_id").take(pa.array(first))]
        yield pa.record_batch(columns, names=["doc_key", "doc_id", "start_word", "n_words", "kept_doc_id"])


def _cut(text: str, spans: list[dict]) -> str:
    """The text without the words of the spans; the white space before a removed passage goes with it."""
    gone = sorted((s["start_word"], s["start_word"] + s["n_words"]) for s in spans)
    data, kept, at, word = text.encode("utf-8", "replace"), [], 0, 0
    lengths = [len(w) for w in data.split()]
    for start, stop in gone:
        begin = _skip(data, at, lengths[word:start])
        kept.append(data[at:begin])
        at = _skip(data, begin, lengths[start:stop])
        word = stop
    kept.append(data[at:])
    return b"".join(kept).decode("utf-8", "replace")


_BLANK = frozenset(b" \t\n\r\x0b\x0c")


def _skip(data: bytes, at: int, lengths: list[int]) -> int:
    """The position after the next words, given their lengths."""
    for length in lengths:
        while data[at] in _BLANK:
            at += 1
        at += length
    return at


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches, _TEXTS):
        at = batch.schema.get_field_index("text")
        texts = [t if not s else _cut(t, s) for t, s in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True)]
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_spans"])


def without_repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, its texts cut by ``repeated_passages``.

    A document of which nothing is left but white space is dropped; documents
    that had no words before stay.
    """
    spans = repeated_passages(docs, min_words, similarity)
    spans = cut_lineage(spans.groupBy("doc_key").agg(F.collect_list(F.struct("start_word", "n_words")).alias("_spans")))
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    marked = keyed.join(spans.withColumnRenamed("doc_key", "_key"), "_key", "left").drop("_key")
    whole = marked.where("_spans is null").drop("_spans")
    cut = marked.where("_spans is not null").mapInArrow(_remove, docs.schema)
    return whole.unionByName(cut.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def clustered(passages: DataFrame) -> DataFrame:
    """``repeated_passages`` with ``component_id``: the smallest document that shared passages lead to.

    It is null where the passage stays in a document without an id.
    """
    passages = cut_lineage(passages)
    groups = connected_components(passages.select("doc_id", "kept_doc_id").distinct(), "doc_id", "kept_doc_id")
    groups = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    cluster = F.coalesce("component_id", "kept_doc_id").alias("component_id")
    return passages.join(groups, "doc_id", "left").select(*passages.columns, cluster)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from one another, clustered by shared passages."""
    return clustered(repeated_passages(read_input(spark, source_dir, "documents")))
