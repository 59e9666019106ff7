"""From raw documents to training sequences, in five stages.

Every stage takes ``(spark, docs, source_dir)`` and works on all that the one
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import decontamination, jaccard_join, language_id, passage_dedup, token_packing
from lakemart.session import read_input, scratch_path


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a language: null, empty or without letters."""
    model = language_id.train_language_model(docs)
    return language_id.with_known_language(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    return jaccard_join.one_per_group(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return passage_dedup.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontamination.clean_documents(docs, read_input(spark, source_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return token_packing.packed_sequences(docs, token_packing.default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("passages", no_repeated_passages),
    ("benchmark", no_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each one's result is stored in the shared folder and read again."""
    docs = read_input(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
