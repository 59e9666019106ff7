"""Periodic runs against a direct search over every start and period."""

from __future__ import annotations

import random

from lakemart.llm.word_runs import collapse_runs, run_report

SCHEMA = "doc_id long, text string, runs string, word string"


def _brute(words: list[str], repeats: int, least: int) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                found.setdefault((start, end - start), period)  # the smallest comes first
            start = max(start + 1, end - period + 1) if end > start + period else start + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _collapsed(words: list[str], runs: list[tuple]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def _texts() -> list[str]:
    r = random.Random(5)
    texts = ["", "one", "a a a a a", "a a a a a a", "a b a b a b a b", "x a b a b a b a b a y", "é é é é é é É", "a " * 700, "a b " * 300 + "a a a a a a a"]
    for _ in range(300):
        words = [r.choice("ab" if r.random() < 0.5 else "abcd") for _ in range(r.randrange(1, 60))]
        if r.random() < 0.5:
            a = r.randrange(len(words))
            words[a:] = words[a : a + r.randrange(1, 6)] * r.randrange(2, 8)
        texts.append(" \t\n".join(words))
    return texts


def test_runs_and_collapsed_texts_match_a_direct_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    for repeats, least in ((4, 6), (2, 2)):
        for at_once in (40, 250_000):
            rows = collapse_runs(docs, repeats, least, at_once).collect()
            assert len(rows) == len(texts)
            for row in rows:
                words = texts[row["doc_id"]].split()
                if len(words) > 500 and repeats == 2:
                    continue
                want = _brute(words, repeats, least)
                assert [tuple(run) for run in row["runs"]] == want, words[:80]
                assert row["text"] == _collapsed(words, want)


def test_odd_rows_and_report(spark):
    rows = [(1, None), (None, "b b b b b b b"), (2, " \n"), (3, "x y " * 3 + "x a a a a a a z"), (3, "x y " * 3 + "x a a a a a a z"), (4, "a b " * 4 + "c c c c c c c c")]
    found = {(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, 0, None, None, None, None), (None, 1, 0, 7, 1, 7000), (2, 0, None, None, None, None), (3, 1, 7, 6, 1, 6000), (4, 2, 8, 8, 1, 8000)}
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
