"""Hard negatives for training embeddings: rows of another label that score nearly as high as the true matches.

Vectors are scanned column by column, as in branch-and-bound search on decomposed
data.  Each anchor reads the dimensions in descending order of its own magnitude.
After every few columns, the smallest and largest values of the columns still
unread bound what a candidate's score can become, and the candidates whose bounds
cannot reach a wanted place leave the bitmap.  Scores of those left are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.session import cut_lineage, scratch_path

FOUND = "anchor int, slot int, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Below every score.
LOWEST = -(1 << 62)


@dataclass
class Columns:
    """Some rows as columns: ``values[d]`` holds dimension d of all of them."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    least: np.ndarray
    most: np.ndarray


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; short ones are filled up with zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def as_columns(batch: pa.RecordBatch, width: int) -> Columns:
    values = np.ascontiguousarray(_matrix(batch.column("vector"), width).T)
    return Columns(np.asarray(batch.column("vec_id")), np.asarray(batch.column("label")), values, values.min(axis=1), values.max(axis=1))


def scan(anchor: np.ndarray, block: Columns, rows: np.ndarray, low: np.ndarray, high: np.ndarray, bar: np.ndarray, count: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``count`` best of any window, and their exact scores.

    Window j takes scores from ``low[j]`` to ``high[j]``; ``bar[j]`` is a score that
    ``count`` rows seen earlier reach.  Equal scores stay, as ids decide on them.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    weights = anchor[order]
    # what the columns from each place on can still add, at least and at most
    parts = np.sort([weights * block.least[order], weights * block.most[order]], axis=0)
    least, most = np.append(np.cumsum(parts[:, ::-1], axis=1)[:, ::-1], [[0], [0]], axis=1)
    scores, floor = np.zeros(len(rows), np.int64), np.maximum(low, bar)
    for begin in range(0, len(order), step):
        end = min(begin + step, len(order))
        for place in range(begin, end):
            scores = scores + weights[place] * block.values[order[place]][rows]
        lower, upper = scores + least[end], scores + most[end]
        alive = np.zeros(len(rows), bool)
        for j in range(len(low)):
            surely = lower[(lower >= low[j]) & (upper <= high[j])]
            if len(surely) >= count:
                floor[j] = max(floor[j], np.partition(surely, len(surely) - count)[len(surely) - count])
            alive |= (upper >= floor[j]) & (lower <= high[j])
        rows, scores = rows[alive], scores[alive]
        if not len(rows):
            break
    return rows, scores


class Best:
    """The best rows so far of every anchor and window."""

    def __init__(self, anchors: int, windows: int, count: int):
        self.scores = np.full((anchors, windows, count), LOWEST)
        self.ids = np.zeros((anchors, windows, count), np.int64)

    def offer(self, anchor: int, window: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            count = self.scores.shape[2]
            ids, scores = np.append(self.ids[anchor, window], ids), np.append(self.scores[anchor, window], scores)
            first = np.lexsort((ids, -scores))[:count]
            self.ids[anchor, window], self.scores[anchor, window] = ids[first], scores[first]

    def rows(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > LOWEST)
        found = [anchor.astype(np.int32), window.astype(np.int32), self.ids[anchor, window, place], self.scores[anchor, window, place]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["anchor", "slot", "vec_id", "score"])


def best_rows(rows: DataFrame, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same_label: bool, count: int, step: int) -> DataFrame:
    """``(anchor, slot, vec_id, score)``: per anchor and window, its ``count`` best rows, numbered by the anchor's place.

    ``low`` and ``high`` have a row per anchor and a column per window; a window
    with ``low > high`` takes nothing.
    """
    ids, labels = anchors["vec_id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)
    vectors = np.stack(anchors["vector"].to_numpy())
    width = vectors.shape[1]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*low.shape, count)
        for batch in batches:
            if not batch.num_rows:
                continue
            block = as_columns(batch, width)
            by_label = {label: np.flatnonzero((block.labels == label) == same_label) for label in np.unique(labels)}
            for i, anchor in enumerate(vectors):
                open_ = np.flatnonzero(low[i] <= high[i])
                if len(open_):
                    others = by_label[labels[i]][block.ids[by_label[labels[i]]] != ids[i]]
                    found, scores = scan(anchor, block, others, low[i, open_], high[i, open_], best.scores[i, open_, -1], count, step)
                    for window in open_:
                        fits = (scores >= low[i, window]) & (scores <= high[i, window])
                        best.offer(i, window, block.ids[found[fits]], scores[fits])
        yield best.rows()

    near = rows.mapInArrow(find, FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def mine_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    anchors_at_once: int = 10_000,
    step: int = 8,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``anchors`` selects.

    ``vectors`` holds vec_id (long), embedding (array of numbers) and label (integer).
    Every component x becomes floor(scale * x), so scores are exact integer inner
    products.  Higher scores come first, ties by the smaller id.  An anchor's
    positives are its first ``positives`` other rows of the same label.  For each of
    them, the first ``negatives`` rows of other labels are returned whose scores lie
    between ``low_percent`` and ``high_percent`` of the positive's score.  If there
    are fewer, all are; a negative positive's score leaves no room for any.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part.  A short vector counts as filled up with zeros.  If an id is
    repeated, each of its rows is a candidate for other ids, and its rows that differ
    are anchors of their own.  Other columns are ignored; no rows give no rows.

    ``anchors_at_once`` anchors at most are sent to the tasks at a time, and each
    such set is compared with all rows where they lie, without a shuffle of vectors.
    """
    spark = vectors.sparkSession
    exact = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    rows = vectors.withColumn("embedding", F.col("embedding").cast("array<double>")).where(_usable(F.col("embedding")))
    rows = rows.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), exact.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")
    )
    rows = cut_lineage(rows)
    asking = rows.where("asks").select("vec_id", "label", "vector").distinct()
    width, count = rows.agg(F.max(F.size("vector")), F.count_if("asks")).first()
    if not count:
        return spark.createDataFrame([], RESULT)
    parts = -(-count // anchors_at_once)
    asking = cut_lineage(asking.withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts))))
    path = scratch_path(spark, "negatives")
    for part in range(parts):
        own = asking.where(F.col("part") == part).orderBy("vec_id", "label", "vector").toPandas()
        if own.empty:
            continue
        own["vector"] = [np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in own["vector"]]
        everything = np.full((len(own), 1), LOWEST + 1), np.full((len(own), 1), -LOWEST)
        matches = best_rows(rows.select("vec_id", "label", "vector"), own, *everything, True, positives, step).toPandas()
        low, high = np.ones((len(own), positives), np.int64), np.zeros((len(own), positives), np.int64)
        place = matches["anchor"].to_numpy(), matches["rank"].to_numpy() - 1
        score = matches["score"].to_numpy(np.int64)
        low[place], high[place] = -(-low_percent * score // 100), high_percent * score // 100
        near = best_rows(rows.select("vec_id", "label", "vector"), own, low, high, False, negatives, step)
        matches["anchor_id"] = own["vec_id"].to_numpy()[matches["anchor"]]
        pairs = spark.createDataFrame(
            matches[["anchor", "rank", "anchor_id", "vec_id", "score"]], "anchor int, slot int, anchor_id long, positive_id long, positive_score long"
        ).withColumn("slot", F.col("slot") - 1)
        near.join(pairs, ["anchor", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
