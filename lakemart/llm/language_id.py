"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit reads a
text's byte n-grams and predicts that bit.  The language whose codeword has the
smallest loss against all predicted bits, weighted by how reliable each
classifier is, wins; a small lead over the next one marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.samples import balanced_sample
from lakemart.session import read_input

UNKNOWN = "und"
_BUCKETS = 1 << 12
#: ASCII without letters becomes a space, A-Z becomes a-z, other bytes stay.
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
_BLOCK = 1 << 20


def has_letter(text: str) -> bool:
    """Whether any character is a letter; number signs such as a half or a circled two are none."""
    return any(map(str.isalpha, text))


def _ngram_vector(text: str) -> np.ndarray:
    """Hashed counts of a text's byte pairs and triples, as a vector of length one."""
    data = text.encode("utf-8", "replace").translate(_PLAIN)
    counts = np.zeros(_BUCKETS)
    for at in range(0, len(data), _BLOCK):
        part = np.frombuffer(b" " + data[at : at + _BLOCK + 2] + b" ", np.uint8).astype(np.uint32)
        pairs = part[:-1] | part[1:] << np.uint32(8)
        triples = pairs[:-1] | part[2:] << np.uint32(16) | np.uint32(1 << 24)
        for grams in (pairs, triples):
            counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=_BUCKETS)
    vector = np.sqrt(counts)
    return vector / np.linalg.norm(vector)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; no two rows are alike.

    Up to six languages get every distinct split into two groups, which keeps
    any two codewords 2**(languages-2) bits apart.  More get random splits, the
    best of 50 drawn tables by its smallest distance.
    """
    if languages == 1:
        return np.ones((1, 1))
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng, bits = np.random.default_rng(0), 12 * int(np.ceil(np.log2(languages)))
    tables = [rng.choice([-1.0, 1.0], (languages, bits)) for _ in range(50)]
    return min(tables, key=lambda t: (t @ t.T - 2 * bits * np.eye(languages)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # n-gram buckets and a constant, by bit
    trust: np.ndarray  # of each bit

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """A probability per text and language."""
        margins = vectors @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]) @ self.trust
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return chance / chance.sum(axis=1, keepdims=True)


def fit_languages(texts: list[str], languages: list[str], steps: int = 300, ridge: float = 1e-4) -> LanguageModel:
    """Train all bit classifiers together, by logistic regression."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((_BUCKETS + 1, 1)), np.ones(1))
    codes = codewords(len(names))
    x = np.stack([np.append(_ngram_vector(t), 1.0) for t in texts]).astype(np.float32)
    y = codes[[names.index(v) for v in languages]].astype(np.float32)
    weights, speed = np.zeros((x.shape[1], y.shape[1]), np.float32), 0.0
    for _ in range(steps):
        gradient = x.T @ (-y / (1 + np.exp(y * (x @ weights)))) / len(x) + ridge * weights
        speed = 0.9 * speed - 4.0 * gradient
        weights = weights + speed
    right = ((x @ weights) * y > 0).mean(axis=0)
    trust = np.clip(2 * right - 1, 0.01, 1.0)
    return LanguageModel(names, codes, weights.astype(np.float64), trust / trust.mean())


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel, lead: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            if not text or not model.languages or not has_letter(text):
                found.append((UNKNOWN, 0.0, True))
                continue
            chance = model.scores(_ngram_vector(text)[None])[0]
            best = int(chance.argmax())
            next_best = float(np.delete(chance, best).max(initial=0.0))
            found.append((model.languages[best], float(chance[best]), float(chance[best]) - next_best < lead))
        names, scores, unsure = zip(*found, strict=True) if found else ((), (), ())
        out = batch.drop_columns(["text"])
        for name, column in (("lang_pred", pa.array(names, pa.string())), ("score", pa.array(scores, pa.float64())), ("ambiguous", pa.array(unsure, pa.bool_()))):
            out = out.append_column(name, column)
        yield out


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept out of training: a stable part of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def train_language_model(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Fit on about ``per_language`` texts of each ``lang`` among the documents that are not held out."""
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = balanced_sample(known.select("text", "lang"), "lang", per_language, ["text", "lang"])
    sample = sample[sample["text"].map(has_letter).astype(bool)]
    return fit_languages(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel, lead: float = 0.2) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, ambiguous)`` per row, from the whole text alone.

    ``score`` is the winner's probability; ``ambiguous`` marks a lead under
    ``lead``.  A text that is null, empty or without letters is ``und`` with
    score 0, as is every text if the model knows no language.  Repeated rows and
    null ids stay; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(
        lambda batches: _predict(batches, model, lead),
        "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean",
    )


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a language.

    Ambiguous texts stay: a short text says little about its language, but is no
    junk for that.  If the model knows no language, every text with letters stays.
    """

    def known(texts: pd.Series) -> pd.Series:
        if not model.languages:
            return pd.Series([has_letter(text or "") for text in texts], dtype=bool)
        batch = pa.record_batch([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
        judged = next(_predict(iter([batch]), model, 0.0))
        return pd.Series([lang != UNKNOWN for lang in judged.column("lang_pred").to_pylist()], dtype=bool)

    # only a flag per text comes back from Python; the rows stay where they are
    return docs.where(F.pandas_udf(known, "boolean")("text"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_input(spark, source_dir, "documents")
    return identify_languages(docs, train_language_model(docs))
