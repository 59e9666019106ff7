"""The main text of web pages, found by boosted trees over the page's elements.

Each block element is described by its tag and names, its subtree's text, link
and element density, its depth and its place among its siblings.  The trees give
the odds that it holds any main text.  A choice for the whole page follows: of
all choices in which no element is kept inside a dropped one, the likeliest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from lakemart.llm.html_layouts import labelled_pages
from lakemart.llm.html_tree import Page, read_page
from lakemart.session import read_input

_TAGS = "p h1 h2 h3 h4 li ul div section article main aside nav header footer form table td blockquote pre".split()


def describe_elements(page: Page, names: dict[str, float]) -> np.ndarray:
    """A row of features per element; ``names`` has the log odds of main text under an attribute word."""
    n = len(page.nodes)
    parent = np.array([node.parent for node in page.nodes])
    # characters, characters in links, marks, runs, elements and paragraphs of each subtree
    total = np.zeros((n, 6))
    for at, text, linked in page.runs:
        total[at, :4] += len(text), linked, text.count(",") + text.count("."), 1
    total[:, 4] = 1
    total[:, 5] = [node.tag == "p" for node in page.nodes]
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i]
    tags = {tag: i for i, tag in enumerate(_TAGS)}
    worst, best, own = np.zeros(n), np.zeros(n), np.zeros(n)
    kind, around = np.zeros((n, len(_TAGS))), np.zeros((n, len(_TAGS)))
    place, seen = np.zeros(n), Counter()
    for i, node in enumerate(page.nodes):
        if node.parent >= 0:
            worst[i], best[i] = worst[node.parent], best[node.parent]
            around[i] = np.maximum(around[node.parent], kind[node.parent])
            place[i] = seen[node.parent]
            seen[node.parent] += 1
        odds = [names.get(name, 0.0) for name in node.names]
        if odds:
            own[i] = sum(odds)
            worst[i], best[i] = min(worst[i], *odds), max(best[i], *odds)
        if node.tag in tags:
            kind[i, tags[node.tag]] = 1
    up = np.maximum(parent, 0)
    chars, whole = total[:, 0], max(total[0, 0], 1)
    siblings = np.array([page.nodes[i].children for i in up])
    numbers = np.column_stack(
        [
            np.log1p(chars),
            total[:, 1] / np.maximum(chars, 1),
            total[:, 2] / np.maximum(chars, 1),
            chars / np.maximum(total[:, 3], 1),
            chars / total[:, 4],
            np.log(total[:, 4]),
            total[:, 5],
            chars / whole,
            chars / np.maximum(chars[up], 1),
            total[up, 1] / np.maximum(chars[up], 1),
            [node.depth for node in page.nodes],
            siblings,
            place / np.maximum(siblings, 1),
            [node.children for node in page.nodes],
            np.arange(n) / n,
        ]
    )
    return np.column_stack([numbers, worst, best, own, kind, around])


def likeliest_choice(parents: list[int], logits: np.ndarray) -> np.ndarray:
    """Which elements to keep: the likeliest choice that keeps every kept element's parent.

    The first element, the page, is always kept.
    """
    keep, drop = -np.logaddexp(0, -logits), -np.logaddexp(0, logits)
    best = keep.copy()  # of a subtree whose root is kept
    none = drop.copy()  # of a subtree that is dropped
    for i in range(len(parents) - 1, 0, -1):
        best[parents[i]] += max(best[i], none[i])
        none[parents[i]] += none[i]
    kept = np.ones(len(parents), bool)
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and best[i] >= none[i]
    return kept


@dataclass
class MainTextModel:
    names: dict[str, float]
    trees: BoostedTrees

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of each page; its blocks are joined by line breaks."""
        read = [read_page(html) for html in pages]
        if not read:
            return []
        logits = self.trees.logits(np.concatenate([describe_elements(page, self.names) for page in read]))
        found, at = [], 0
        for page in read:
            own, at = logits[at : at + len(page.nodes)], at + len(page.nodes)
            kept = likeliest_choice([node.parent for node in page.nodes], own)
            found.append("\n".join(text for node, text, _ in page.runs if kept[node]))
        return found


def train_main_text_model(pages: int = 1200) -> MainTextModel:
    """Fit to ``pages`` invented pages of known layout (the sample's bound)."""
    read = [read_page(html) for html in labelled_pages(pages)]
    labels, seen, with_main = [], Counter(), Counter()
    for page in read:
        main = np.array([node.main for node in page.nodes])
        for i in range(len(main) - 1, 0, -1):
            main[page.nodes[i].parent] |= main[i]
        labels.append(main)
        for node, holds in zip(page.nodes, main, strict=True):
            seen.update(node.names)
            with_main.update(node.names if holds else ())
    names = {name: float(np.log((with_main[name] + 0.5) / (count - with_main[name] + 0.5))) for name, count in seen.items() if count >= 10}
    rows = np.concatenate([describe_elements(page, names) for page in read])
    return MainTextModel(names, fit_boosted_trees(rows, np.concatenate(labels).astype(float)))


def _extract(batches: Iterator[pa.RecordBatch], model: MainTextModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 50):
            part = batch.slice(at, 50)
            texts = model.texts([html or "" for html in part.column("html").to_pylist()])
            yield pa.record_batch(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per row of ``pages`` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined in page order
    by a line break.  A null, empty or textless page gives an empty text; broken
    markup is read as far as it goes.  Repeated rows stay; other columns are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(lambda batches: _extract(batches, model), "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_input(spark, source_dir, "pages"), train_main_text_model())
