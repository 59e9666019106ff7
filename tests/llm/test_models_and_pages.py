"""Trained models on held-out invented rows, and page jobs on small pages."""

from __future__ import annotations

import gzip
import random
import zlib

import numpy as np
import pytest

from lakemart.llm import html_extraction, html_layouts, html_tree, language_id, toxicity, url_filters, vector_search, warc_derivatives

_SOUNDS = {"aa": ["tha", "ing", "wer"], "bb": ["ung", "sch", "ein"], "cc": ["eau", "oui", "ré"]}


def _language_rows(seed: int) -> list[tuple]:
    r = random.Random(seed)
    make = lambda lang: " ".join("".join(r.choices(_SOUNDS[lang], k=r.randint(1, 3))) for _ in range(r.randint(3, 60)))
    return [(i, make(lang := r.choice(list(_SOUNDS))), lang) for i in range(300)]


def test_languages_of_held_out_documents(spark):
    rows = [*_language_rows(0), (1000, None, "aa"), (1001, "", None), (1002, "123 !?", "bb"), (None, "thaing wer", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.train_language_model(docs)).toPandas()
    known = {i: lang for i, text, lang in rows[:300]}
    held = found[found.held_out & found.doc_id.isin(known)]
    assert len(held) > 40 and (held.lang_pred == held.doc_id.map(known)).mean() > 0.97
    assert set(found[found.doc_id.isin([1000, 1001, 1002])].lang_pred) == {"und"} and len(found) == len(rows)
    untrained = language_id.fit_languages([], [])
    assert language_id.identify_languages(docs, untrained).where("lang_pred != 'und'").count() == 0


def test_texts_stay_when_no_language_can_be_learnt(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None), (3, "12 !", None), (4, "été", None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        model = language_id.train_language_model(rows)
        assert language_id.identify_languages(rows, model).where("lang_pred = 'und'").count() == rows.count()
    assert {r["doc_id"] for r in language_id.with_known_language(docs, model).collect()} == {1, 4}


def test_codewords_stay_apart():
    for n in (2, 4, 9, 20):
        codes = language_id.codewords(n)
        assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= n // 2


def test_toxicity_of_unseen_misspellings():
    r = random.Random(0)
    words = lambda n: ["".join(r.choices("ka lo mi ne su ta ru".split(), k=3)) for _ in range(n)]
    bad = ["blorgface", "grumpfish"]  # made up for the test
    texts = [" ".join(words(30) + (r.choices(bad, k=2) if i % 2 else [])) for i in range(600)]
    model = toxicity.fit_toxicity(texts, [i % 2 for i in range(600)])
    assert model.score(" ".join([*words(28), "blorgfaces", "grumpfissh"])) > 0.7
    assert model.score(" ".join(words(30))) < 0.3
    assert 0 <= model.score(None) <= 1 and 0 <= model.score("") <= 1


def test_frequent_signs_of_toxicity_count():
    r = random.Random(1)
    words = lambda n: ["".join(r.choices("ka lo mi ne su ta ru".split(), k=3)) for _ in range(n)]
    texts = [" ".join(words(30) + ["blorgface"] * (i % 2)) for i in range(400)]  # made up for the test
    model = toxicity.fit_toxicity(texts, [i % 2 for i in range(400)])
    own = np.concatenate(list(toxicity.subword_ids("blorgface")))
    assert (model.table[own] > 0).mean() > 0.9
    assert model.score(" ".join([*words(30), "blorgface"])) > 0.7 > 0.3 > model.score(" ".join(words(30)))


def test_a_few_insults_count_in_long_texts():
    r = random.Random(2)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    words = lambda n: ["".join(r.choices(syllables, k=3)) for _ in range(n)]
    bad = ["blorgface", "grumpfish", "snarkwit", "dweebling", "quobhead", "zilchbrain"]  # made up for the test
    texts = [" ".join(words(r.choice([30, 200, 1500])) + r.sample(bad, 2 * (i % 2))) for i in range(900)]
    model = toxicity.fit_toxicity(texts[:600], [i % 2 for i in range(600)])
    found = np.array([model.score(t) >= 0.7 for t in texts[600:]])
    assert found[1::2].mean() > 0.95 and found[::2].mean() < 0.05


def test_main_text_of_unseen_layouts(spark):
    model = html_extraction.train_main_text_model(500)
    pages = html_layouts.labelled_pages(150, seed=5)
    read = [html_tree.read_page(html) for html in pages]
    want = ["\n".join(text for node, text, _ in page.runs if page.nodes[node].main) for page in read]
    assert np.mean([a == b for a, b in zip(model.texts(pages), want, strict=True)]) > 0.93
    html = "<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><p>One<b>two</b>\n three<p>Four</article><footer>&copy; x</footer>"
    rows = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_extraction.extract_main_text(rows, model).collect()}
    assert found[1] == "A & B\nOnetwo three\nFour" and found[2] == found[3] == ""


def test_kept_elements_have_kept_parents():
    kept = html_extraction.likeliest_choice([-1, 0, 1, 1, 0], np.array([0.0, -1.0, 3.0, -2.0, -1.0]))
    assert kept.tolist() == [True, True, True, False, False]


def test_url_verdicts_follow_rules_and_aliases(spark):
    pages = [
        (1, "http://A.Example.org/es/x?q", None), (2, "https://example.org/en/12", None), (3, "http://example.org/en/2#f", None),
        (4, "http://x.net/a", '<link rel="canonical" href="http://b.com/de/1">'), (5, "http://y.net/a", "<link href='http://x.net/a' rel=canonical>"),
        (6, "http://z.net/", '<meta http-equiv="refresh" content="0; url=http://y.net/a">'), (7, "http://q.net/", None), (8, None, None), (9, "no address", None),
        (10, "http://v.net/", '<link rel="canonical" href="http://b.com/de/2">'), (11, "http://b.com/de/2", '<link rel="canonical" href="http://b.com/fr/2">'),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filters.judged_pages(table, url_filters.page_links(table)).collect()}
    assert found[1] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert found[2][2:] == ("example.org/en/1", "block") and found[3][2:] == ("org/", "allow")
    assert [found[i][3] for i in (4, 5, 6, 7)] == ["block", "block", "block", "allow"]
    assert found[8] == found[9] == ("", "", None, "allow")
    assert found[10][3] == "allow" and found[11][3] == "block"  # an allowed alias saves the page, but not from its own rule


def test_derivatives_refer_to_their_source(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><p>Text &lt;"
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\nWARC-Payload-Digest: sha1:X\r\n"
    record = head + b"Content-Length: %d\r\n\r\n" % len(page) + page + b"\r\n\r\n"
    found = warc_derivatives.derivative_records(spark.createDataFrame([(bytearray(record),), (None,), (bytearray(b"junk"),)], "record binary")).collect()
    assert sorted(str(r["record_type"]) for r in found) == ["None", "None", "conversion", "metadata"]
    text = next(r for r in found if r["record_type"] == "conversion")
    head, body = bytes(text["record"]).split(b"\r\n\r\n", 1)
    assert body == b"Text <\r\n\r\n" and b"WARC-Refers-To: <urn:uuid:1>" in head and text["source_digest"] == "sha1:X"
    assert text["block_digest"] == warc_derivatives.digest(b"Text <")


def test_compressed_bodies_are_read_whole_or_refused():
    def record(coding: str, body: bytes) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\nContent-Encoding: {coding}\r\n\r\n".encode() + body
        return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\n" + http

    members = gzip.compress(b"one ") + gzip.compress(b"two")
    for coding, body in (("gzip", members), ("deflate, gzip", gzip.compress(zlib.compress(b"one two"))), ("identity", b"one two")):
        assert warc_derivatives.derive(record(coding, body))[1]["record"].endswith(b"\r\n\r\none two\r\n\r\n")
    for coding, body in (("br", b"junk"), ("gzip, br", b"junk"), ("gzip", members[:-9])):
        with pytest.raises(ValueError):
            warc_derivatives.derive(record(coding, body))


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(0)
    vectors = r.normal(size=(1500, 12)) * r.uniform(0.5, 2, (1500, 1))
    vectors[200:600] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), lists=16, per_task=100).toPandas()
    hits = 0
    for query in range(0, 1500, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(1500), -scores]) if i != query][:20]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own.score, scores[own.vec_id], rtol=1e-12)
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 20 * 75
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_one_scan_finds_the_nearest_vectors_of_many_queries():
    r = np.random.default_rng(2)
    vectors = r.normal(size=(600, 24))
    vectors[300:420] = vectors[300]  # equal vectors all stay, as their ids decide
    queries, others = vectors[280:320], np.ones((40, 600), bool)
    others[np.arange(40), np.arange(280, 320)] = False
    query, row = vector_search.scan(queries, vectors, others, 10, 8, 6.0)
    distance = np.where(others, ((queries[:, None] - vectors) ** 2).sum(axis=2), np.inf)
    for i, own in enumerate(distance):
        assert row[query == i].tolist() == np.flatnonzero(own <= np.sort(own)[9] + 1e-9).tolist()
    query, row = vector_search.scan(queries, vectors[:8], others[:, :8], 10, 8, 6.0)
    assert len(query) == len(row) == 40 * 8


def test_neighbours_of_repeated_ids(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(200, 8))
    ids = np.arange(200) // 2 * 2  # two different vectors under each id
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id = 4"), count=5, lists=1, doubt=9.0).toPandas()
    scores = np.concatenate([(vectors * vectors[row]).sum(axis=1)[ids != 4] for row in (4, 5)])
    assert found.sort_values("rank")["rank"].tolist() == [1, 2, 3, 4, 5] and 4 not in set(found.vec_id)
    assert np.allclose(np.sort(found.score)[::-1], np.sort(scores)[::-1][:5], rtol=1e-12)


def test_vectors_are_dealt_out_once(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(4).normal(size=(100, 4)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    plan = vector_search.nearest_vectors(table, table, lists=4)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan and "SortMergeJoin" not in plan


def test_queries_in_small_groups_find_their_neighbours():
    r = np.random.default_rng(1)
    sizes = [330] * 60 + [10] * 20
    vectors = np.repeat(r.normal(size=(80, 32)), sizes, axis=0) + r.normal(0, 0.15, (20_000, 32))
    index = vector_search.train_index(vectors, float(np.linalg.norm(vectors, axis=1).max()), 64, 20, 0.97)
    lifted = index.lift(vectors, query=False)
    home = vector_search._nearest(lifted, index.centres, 1)[:, 0]
    held = np.bincount(home, minlength=64)
    asked = np.arange(19_800, 20_000)
    looked = index.lists_for(index.lift(vectors[asked], query=True), held, 20)
    best = np.argsort(-(vectors[asked] @ vectors.T), axis=1)[:, :21]
    assert min(held[lists].sum() for lists in looked) >= 80
    assert np.mean([np.isin(home[own], lists).mean() for own, lists in zip(best, looked, strict=True)]) > 0.95
    assert np.mean([len(lists) for lists in looked]) < 64
