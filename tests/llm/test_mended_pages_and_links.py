"""Hand-written pages, links and texts on which readers tend to trip."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakemart.llm import language_id, toxicity, url_filters
from lakemart.llm.html_tree import read_page


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><p>One</p><button>Go<p>Two</p></article>", ["One", "Two"]),
        ("<p>One</p><select><option>x<div>Two</div>", ["One", "Two"]),
        ("<p>One</p><iframe src=x><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><button>Go</button> more<p>Two", ["One", "more", "Two"]),
        ("<p>One</p><script>var a = '<p>Two</p>'", ["One"]),
    ],
)
def test_an_unclosed_element_hides_no_more_than_itself(html, text):
    assert [run for _, run, _ in read_page(html).runs] == text


def test_relative_and_escaped_targets(spark):
    base = "https://A.example/x/y/page?q=1"
    targets = {
        "b": "a.example/x/y/b", "./b?c=1": "a.example/x/y/b?c=1", "../b": "a.example/x/b", "../../../b": "a.example/b", "?p=1&amp;r=2": "a.example/x/y/page?p=1&r=2",
        "/z": "a.example/z", "//c.example/z": "c.example/z", "http://D.example": "d.example/", "mailto:x@a.example": None, "#top": None,
    }
    rows = spark.createDataFrame([(base, target) for target in targets], "url string, target string")
    found = rows.select("target", url_filters.address(url_filters.absolute(F.col("target"), F.col("url"))).alias("b")).collect()
    assert {r["target"]: r["b"] for r in found} == targets
    pages = spark.createDataFrame([(base, '<link rel="canonical" href="b?x=1&amp;y=2">')], "url string, html string")
    assert [r["b"] for r in url_filters.page_links(pages).collect()] == ["a.example/x/y/b?x=1&y=2"]


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (4, "\u00bd \u2461 12", None), (5, "\u00e9", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(["the cat and the dog"], ["en"])
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert found == {1: "en", 4: "und", 5: "en"}


def test_toxicity_is_learnt_from_labelled_documents(spark):
    """Made-up insults; ids, repeated texts and clashing columns must not matter."""
    rows = [(i, f"you are a {'blorfing snark' if i % 4 == 0 else 'pleasant reader'} number {i % 90}", "clash", "clash") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, "", ""), (900, "", "", "")], "doc_id long, text string, hash string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels, per_label=100)
    found = toxicity.score_toxicity(docs, model).collect()
    assert len(found) == 602
    kept_out = [r for r in found if r["held_out"] and r["doc_id"] < 600]
    assert kept_out and all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in kept_out)
    empty = toxicity.train_toxicity_model(docs.limit(0), labels)
    assert toxicity.score_toxicity(docs.limit(0), empty).count() == 0
