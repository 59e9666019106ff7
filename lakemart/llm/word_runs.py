"""Stretches of words that repeat with a period, such as stuck phrases and looping output.

The words of a text are put in a suffix array with its longest common prefixes.
Every interval of suffixes that share d words splits into children that go on
differently.  A child's suffix i pairs with suffix i + d of another child of the
same interval exactly where d words stand twice in a row and the period ends.
These squares are looked up in the inverse of the suffix array, from the smaller
side of every split, and are rotated to the left into whole runs.  All steps are
array operations over the texts of a batch at once; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, each suffix's place in it, and the words that neighbours share.

    Equal numbers are equal words.  The third array has one more entry than the
    others: entry k counts what suffixes k - 1 and k share, and both ends are 0.
    Ranks by the first 1, 2, 4, ... words are refined only where suffixes still tie.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    open_, slots, keys = order, np.arange(n), words[order]
    rank = np.full(n + 1, -1, np.int64)  # past the end, where nothing is equal
    levels, width = [], 1
    while len(open_):
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(first, len(keys)))
        rank[open_] = np.repeat(slots[first], sizes)
        levels.append(rank.copy())
        tied = np.repeat(sizes > 1, sizes)
        open_, slots = open_[tied], slots[tied]
        keys = rank[open_] * (n + 1) + rank[np.minimum(open_ + width, n)] + 1
        turn = np.argsort(keys, kind="stable")
        open_, keys = open_[turn], keys[turn]
        order[slots] = open_
        width *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n + 1, np.int64)
    for level in reversed(range(len(levels))):
        step = (levels[level][left] == levels[level][right]).astype(np.int64) << level
        left, right = left + step, right + step
        shared[1:n] += step
    return order, place, shared


def squares(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """``(end, period)`` of every place where two equal blocks of words end and the period with them.

    ``longest`` bounds the words of one text.  Texts must not have numbers in common.
    """
    order, place, shared = suffix_array(words)
    nodes = np.flatnonzero(shared)
    depth = shared[nodes]
    minima = [np.append(shared, 0)]
    for level in range(int(longest).bit_length()):
        half = 1 << level
        minima.append(np.minimum(minima[-1], np.append(minima[-1][half:], np.zeros(min(half, len(shared) + 1), np.int64))))
    low, high = nodes.copy(), nodes + 1
    for level in reversed(range(len(minima))):
        step = 1 << level
        wider = (low >= step) & (minima[level][np.maximum(low - step, 0)] >= depth)
        low = low - wider * step
        wider = (high < len(shared)) & (minima[level][np.minimum(high, len(shared))] > depth)
        high = high + wider * step
    low -= 1
    left_smaller = nodes - low <= high - nodes
    begin, count = np.where(left_smaller, low, nodes), np.minimum(nodes - low, high - nodes)
    other, beyond = np.where(left_smaller, nodes, low), np.where(left_smaller, high, nodes)
    ends, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    before = np.concatenate(([0], np.cumsum(count)))
    cut = 0
    while cut < len(nodes):  # in parts, so that memory stays bounded
        stop = max(cut + 1, int(np.searchsorted(before, before[cut] + 2_000_000, "right")) - 1)
        node = np.repeat(np.arange(cut, stop), count[cut:stop])
        suffix = order[begin[node] + np.arange(len(node)) + before[cut] - before[node]]
        for sign in (1, -1):
            partner = suffix + sign * depth[node]
            inside = (partner >= 0) & (partner < len(words))
            spot = place[np.where(inside, partner, 0)]
            hit = np.flatnonzero(inside & (spot >= other[node]) & (spot < beyond[node]))
            period = depth[node[hit]]
            ends.append(np.minimum(suffix[hit], partner[hit]) + 2 * period)
            periods.append(period)
        cut = stop
    return np.concatenate(ends), np.concatenate(periods)


def _start_of(words: np.ndarray, end: int, period: int) -> int:
    """Rotate a square that ends at ``end`` to the left as far as its period holds."""
    start, step = end - 2 * period, 64
    while start > 0:
        low = max(start - step, 0)
        apart = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(apart):
            return low + int(apart[-1]) + 1
        start, step = low, 2 * step
    return start


def find_runs(words: np.ndarray, longest: int, repeats: int, min_words: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs with at least ``repeats`` periods and ``min_words`` words, in order."""
    ends, periods = squares(words, longest)
    # a run's last square has more periods before it if the run is long enough
    far = ends - repeats * periods
    enough = (far >= 0) & (words[np.maximum(far, 0)] == words[np.maximum(far, 0) + periods])
    ends, periods = ends[enough], periods[enough]
    turn = np.lexsort((periods, ends))
    runs, last, known = [], -1, []
    for end, period in zip(ends[turn].tolist(), periods[turn].tolist(), strict=True):
        if end != last:
            last, known = end, []
        if any(period % smaller == 0 and start <= end - 2 * period for start, smaller in known):
            continue  # a multiple of the smallest period
        start = _start_of(words, end, period)
        known.append((start, period))
        if end - start >= max(min_words, repeats * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(ids: list, texts: list[list[bytes]], repeats: int, min_words: int) -> pa.RecordBatch:
    """The runs of some texts, and the texts without what repeats."""
    sizes = np.array([len(text) for text in texts], np.int64)
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [word for text in texts for word in text]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    codes, seen = pd.factorize(flat)
    numbers = np.repeat(np.arange(len(texts)), sizes) * max(len(seen), 1) + codes
    kept, own = np.zeros(len(flat) + 1, np.int64), [[] for _ in texts]
    for start, length, period in find_runs(numbers, int(sizes.max(initial=0)), repeats, min_words) if len(flat) else []:
        kept[start + period] += 1
        kept[start + length] -= 1
        text = int(np.searchsorted(starts, start, "right")) - 1
        own[text].append({"start": start - int(starts[text]), "length": length, "period": period})
    stays = np.cumsum(kept)[:-1] == 0
    left = [b" ".join(flat[a:b][stays[a:b]] if runs else flat[a:b]).decode() for a, b, runs in zip(starts[:-1], starts[1:], own, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(own, _RUN_TYPE), pa.array(left, pa.string())], names=["doc_id", "runs", "text"]
    )


def collapse_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6, words_at_once: int = 250_000) -> DataFrame:
    """``(doc_id, runs, text)`` for each row of ``docs`` (doc_id long, text string).

    Words are runs of anything but ASCII white space, compared exactly and counted
    from 0.  ``runs`` holds ``(start, length, period)`` of every stretch that has at
    least ``repeats`` times its smallest period and ``min_words`` words and that no
    neighbouring word continues, by start and period.  ``text`` is the text after
    every run is cut back to its first period, with one space between words.

    A null, empty or blank text has no runs and an empty ``text``.  A null id stays
    null, repeated rows each give a row, and other columns are ignored.  Texts are
    whole, whatever their length; about ``words_at_once`` words, and one text at
    least, are worked on together.  No rows give no rows.
    """

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                if texts and held + len(words) > words_at_once:
                    yield _collapse(ids, texts, repeats, min_words)
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(words)
                held += len(words)
        if texts:
            yield _collapse(ids, texts, repeats, min_words)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(runs, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one with most periods, and digests of the runs and of the collapsed text.

    The strongest run has the greatest length for its period; ties go to the
    smallest start, then period.  Without runs its four columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["length"].alias("length")
    )))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), F.concat(r["period"].cast("string"), F.lit("\n"))))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.shorter")).alias("period"),
        F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
