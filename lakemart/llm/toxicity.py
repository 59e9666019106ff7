"""Toxicity scores from subword embeddings that are averaged into a linear softmax.

A text is the average of the embeddings of its words' n-grams, each taken with
the word's ends, and two logits are read from that average.  An n-gram weighs as
the root of its share in the text, so that a few insults still count in a long
one.  Embeddings and output layer are trained jointly.  A misspelt word shares
most n-grams with the right spelling, so it gets nearly the same vector without
ever having been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.language_id import held_out
from lakemart.llm.samples import sampled_ids
from lakemart.llm.shingles import word_hashes
from lakemart.session import read_input

_BUCKET_BITS = 20
_SIZES = (3, 4, 5, 6)
#: ASCII without letters and digits becomes a space, A-Z becomes a-z, other bytes stay.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BLOCK = 1 << 20


def subword_ids(text: str) -> Iterator[np.ndarray]:
    """Hashed words and n-grams of a text, block by block.

    The n-grams are runs of 3 to 6 bytes with a space at most at either end.
    """
    found = text.encode("utf-8", "replace").translate(_PLAIN).split()
    yield (word_hashes(found) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    data = b" ".join(found)
    at = 0
    while at < len(data):
        stop = at + _BLOCK
        if stop < len(data):
            stop = data.find(b" ", stop) if data.find(b" ", stop) >= 0 else len(data)
        part = np.frombuffer(b" " + data[at:stop].strip() + b" ", np.uint8)
        at = stop
        blanks = np.concatenate([[0], np.cumsum(part == 32)])
        hashed = part.astype(np.uint64)
        for size in range(2, max(_SIZES) + 1):
            if len(part) < size:
                break
            hashed = hashed[:-1] * np.uint64(0x9E3779B97F4A7C15) + part[size - 1 :]
            if size in _SIZES:
                # no space between the first and the last byte
                inner = blanks[size - 1 : len(part)] - blanks[1 : len(part) - size + 2] == 0
                ids = (hashed[inner] * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(64 - _BUCKET_BITS)
                yield ids.astype(np.int64)


@dataclass
class ToxicityModel:
    """``table`` holds each n-gram's embedding times the output layer: its share in the logit."""

    table: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        telling, count = [np.zeros(0, np.int64)], 0
        for ids in subword_ids(text or ""):
            telling.append(ids[self.table[ids] != 0])
            count += len(ids)
        found, times = np.unique(np.concatenate(telling), return_counts=True)
        total = float((self.table[found] * np.sqrt(times / max(count, 1))).sum())
        return float(1 / (1 + np.exp(-np.clip(total + self.bias, -60, 60))))


def _telling(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Whether each n-gram's share of toxic texts differs from that of the others by more than chance would have it."""
    held = np.zeros((2, 1 << _BUCKET_BITS))
    for text, label in zip(texts, toxic.astype(int), strict=True):
        held[label, np.unique(np.concatenate(list(subword_ids(text))))] += 1
    sizes = np.array([(~toxic).sum(), toxic.sum()])
    share = held.sum(axis=0) / len(texts)
    error = np.sqrt(share * (1 - share) * (1 / sizes).sum())
    # four standard errors: of a million n-grams without a meaning, some sixty pass
    apart = np.abs(held[1] / sizes[1] - held[0] / sizes[0]) > min(4.0, 0.5 * np.sqrt(len(texts))) * error
    return apart & (held.sum(axis=0) >= min(3, len(texts) // 2))


def fit_toxicity(texts: list[str], labels: list[int], dimensions: int = 8, steps: int = 200, rate: float = 0.3, ridge: float = 1e-6) -> ToxicityModel:
    """Train embeddings and softmax layer together, by Adam on all texts at once.

    N-grams that are about as frequent in both labels, or in fewer than 3 texts,
    keep a zero vector: they can't tell these apart.
    """
    buckets = 1 << _BUCKET_BITS
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(buckets), {0: -4.0, 1: 4.0}.get(next(iter(labels), 0), -4.0))
    telling = _telling(texts, np.asarray(labels) == 1)
    rows, columns, values = [], [], []
    # the n-grams are cut anew, as all those of the sample take much more memory than the telling ones
    for row, text in enumerate(texts):
        ids = np.concatenate(list(subword_ids(text)))
        found, times = np.unique(ids[telling[ids]], return_counts=True)
        rows.append(np.full(len(found), row))
        columns.append(found)
        values.append(np.sqrt(times / max(len(ids), 1)))
    row, column, value = np.concatenate(rows), np.concatenate(columns), np.concatenate(values)
    used, column = np.unique(column, return_inverse=True)
    target = np.eye(2)[labels]
    rng = np.random.default_rng(0)
    # embeddings, output layer and its constants
    state = [rng.normal(0, 0.01, (len(used), dimensions)), rng.normal(0, 0.5, (dimensions, 2)), np.zeros(2)]
    mean, spread = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]

    def gathered(index: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(index, value * weights, minlength=size)

    for step in range(1, steps + 1):
        embedding, layer, constant = state
        # the mean embedding enters through the layer only, so n-grams are projected before they are averaged
        projected = embedding @ layer
        logits = np.stack([gathered(row, projected[column, k], len(texts)) for k in (0, 1)], axis=1) + constant
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) / len(texts)
        back = np.stack([gathered(column, error[row, k], len(used)) for k in (0, 1)], axis=1)
        gradients = [back @ layer.T + ridge * embedding, embedding.T @ back + ridge * layer, error.sum(axis=0)]
        for i, gradient in enumerate(gradients):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            spread[i] = 0.999 * spread[i] + 0.001 * gradient**2
            move = mean[i] / (1 - 0.9**step) / (np.sqrt(spread[i] / (1 - 0.999**step)) + 1e-8)
            state[i] = state[i] - rate * (0.2 if i else 1.0) * move
    embedding, layer, constant = state
    table = np.zeros(buckets, np.float32)
    table[used] = embedding @ (layer[:, 1] - layer[:, 0])
    return ToxicityModel(table, float(constant[1] - constant[0]))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.array([model.score(t) for t in batch.column("text").to_pylist()], np.float64)
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
            names=["doc_id", "held_out", "score", "predicted"],
        )


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> ToxicityModel:
    """Fit on about ``per_label`` toxic and as many other labelled documents that are not held out."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    own = docs.where(~held_out(F.col("doc_id"), 3, 1) & F.col("text").isNotNull()).select("doc_id", "text")
    # chosen by ids and hashes, so that only the texts of the sample are moved
    chosen = sampled_ids(own.select("doc_id", F.xxhash64("text").alias("hash")).join(known, "doc_id"), "toxic", per_label)
    sample = own.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.min("toxic").alias("toxic")).toPandas().sort_values("text", ignore_index=True)
    return fit_toxicity(sample["text"].tolist(), [int(t) for t in sample["toxic"]])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` per row, from the whole text alone.

    A null or empty text gets the model's base rate.  Repeated rows and null ids
    stay; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id"), 3, 1).alias("held_out"), "text")
    return rows.mapInArrow(lambda batches: _score(batches, model, threshold), "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_input(spark, source_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, read_input(spark, source_dir, "labels")))
