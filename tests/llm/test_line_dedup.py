"""Repeated lines against a plain count of every line."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from lakemart.llm.line_dedup import SLICE_BITS, SeenTwice, drop_repeated_lines

SCHEMA = "doc_id long, text string, h1 string, number string"


def _texts() -> list[tuple]:
    r = random.Random(2)
    lines = [f"Line {i} É{'x' * (i % 7)}" for i in range(60)] + ["", " ", "a", "é", "éé"]
    rows = []
    for i in range(400):
        own = [r.choice(lines) if r.random() < 0.3 else f"own {r.random()}" for _ in range(r.randrange(0, 12))]
        own = [r.choice([line, line.upper() if line.isascii() else line, f"\t{line} \r"]) for line in own]
        rows.append((i, "\n".join(own)))
    rows += [(500, None), (501, ""), (None, "Line 1 Éx\nLine 1 Éx\nonly here"), (None, "a\n\n"), (7, "a\na\nb"), rows[3], rows[3], (502, "z" * 50_000 + "\na")]
    return rows


def _key(line: str) -> bytes:
    return line.encode().lower().strip()


def _brute(rows: list[tuple], min_docs: int, min_chars: int, keep_first: bool) -> list[tuple]:
    holders = defaultdict(list)
    for doc_id, text in rows:
        seen = set()
        for number, line in enumerate((text or "").split("\n")):
            if _key(line) not in seen:
                seen.add(_key(line))
                holders[_key(line)].append((doc_id is not None, doc_id or 0, number))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = []
        for number, line in enumerate(lines):
            own = holders[_key(line)]
            repeated = len(own) >= min_docs and len(_key(line).decode()) >= max(1, min_chars)
            stays.append(not repeated or (keep_first and min(own) == (doc_id is not None, doc_id or 0, number)))
        out.append((doc_id, "\n".join(line for line, keep in zip(lines, stays, strict=True) if keep), len(lines), len(lines) - sum(stays)))
    return out


@pytest.mark.parametrize(("min_docs", "min_chars", "keep_first"), [(10, 1, False), (2, 2, True)])
@pytest.mark.parametrize("broadcast_lines", [1_000_000, 0])
def test_lines_match_a_plain_count(spark, min_docs, min_chars, keep_first, broadcast_lines):
    rows = _texts()
    docs = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(5)
    found = drop_repeated_lines(docs, min_docs, min_chars, keep_first, broadcast_lines)
    order = lambda out: sorted(out, key=repr)
    assert order(map(tuple, found.collect())) == order(_brute(rows, min_docs, min_chars, keep_first))


def test_no_rows_and_no_repeats(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert drop_repeated_lines(spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")).collect()[0]["n_dropped"] == 0


def test_filters_suspect_every_repeat_and_little_else():
    r = np.random.default_rng(0)
    values = r.integers(0, 1 << 63, 60_000, dtype=np.uint64)
    seen = SeenTwice(SLICE_BITS)
    for part in (values[:40_000], values[40_000:], values[:500], values[50_000:50_500]):
        seen.add(part)
    places = SeenTwice.places(values, SLICE_BITS)
    held = seen.twice[places >> 3] >> (places & 7) & 1
    suspected = (held[: len(values)] & held[len(values) :]).astype(bool)
    assert suspected[:500].all() and suspected[50_000:50_500].all()
    assert suspected.sum() < 1000 + 0.02 * len(values)
