"""Streaming variants of the feed consumer and the feed curation.

* :func:`raw_consumer_stream` reads a message log as a stream and writes the
  decoded raw table; a message position stored by an earlier epoch is never
  written again, and a retried epoch replaces its own output.
* :func:`curation_stream` reads the raw table as a stream and merges each
  micro-batch into every curated table, all in one step:
  a key the table lacks is added, a key seen again keeps the row of the
  latest message, so versions of one key arriving in different batches
  resolve exactly as in the batch job, and the stored tables never grow
  beyond one row per key.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators import topics
from lakemart.plans.topics import ERASED, FEED_TOPICS, curated_changes, curated_table, decoded_feed, feed, without_erased
from lakemart.state.keyed import KeyedTables
from lakemart.streaming.incremental import EPOCH, run_available, unseen, write_epoch

RAW_COLUMNS = ["topic", "partition", "offset", "timestamp", "key_text", "schema_id", "status", "value_json", "loaded_at"]


def raw_consumer_handler(
    schemas: Mapping[int, str],
    raw_path: str,
    quarantine_path: str,
    clock: Callable[[], dt.datetime],
    topic_names: Sequence[str] = FEED_TOPICS,
):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        msgs = topics.of_topics(batch, topic_names)
        fresh = unseen(msgs, raw_path, list(topics.MESSAGE_KEY), epoch_id, prune_on=["topic"])
        decoded = topics.decode_messages(fresh, schemas, clock())
        write_epoch(decoded, raw_path, epoch_id, ["topic", "partition", "offset"])
        spark = batch.sparkSession
        mine = spark.read.parquet(raw_path).where(F.col(EPOCH) == epoch_id)
        write_epoch(mine.where(F.col("status") == "undecodable").drop(EPOCH), quarantine_path, epoch_id)

    return handle


def raw_consumer_stream(
    stream: DataFrame,
    schemas: Mapping[int, str],
    root: str,
    clock: Callable[[], dt.datetime],
) -> str:
    """Run the consumer over everything available; returns the raw table path."""
    raw = os.path.join(root, "raw", "feed_messages")
    quarantine = os.path.join(root, "raw", "feed_messages_quarantine")
    run_available(stream, raw_consumer_handler(schemas, raw, quarantine, clock), os.path.join(root, "checkpoints", "consumer"))
    return raw


def raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    return spark.read.parquet(raw_path).select(*RAW_COLUMNS)


def curation_handler(feed_name: str, schema_versions: DataFrame, root: str):
    f = feed(feed_name)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        tables = KeyedTables(batch.sparkSession, root)
        records = without_erased(decoded_feed(batch, schema_versions, f), tables.read(ERASED), f).persist()
        try:
            tables.merge(curated_changes(records, f))
        finally:
            records.unpersist()

    return handle


def curation_stream(raw_stream: DataFrame, feed_name: str, schema_versions: DataFrame, root: str) -> None:
    run_available(raw_stream, curation_handler(feed_name, schema_versions, root), os.path.join(root, "_checkpoint"))


def curated_view(spark: SparkSession, root: str, table: str, loaded_at: dt.datetime) -> DataFrame:
    """A curated table as the batch job writes it (one row per key)."""
    return curated_table(KeyedTables(spark, root), table).withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
