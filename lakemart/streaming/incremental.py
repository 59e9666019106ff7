"""Structured Streaming jobs whose results equal the batch jobs, whatever the
micro-batch split and across stops and restarts.

Pattern.  Each stream runs ``foreachBatch`` with a checkpoint, so Spark
records which input files each epoch consumed.  Inside a batch:

* rows already stored by an *earlier* epoch are dropped (an anti join on the
  row's identity, restricted by a pushed-down filter to the days the batch
  touches), so redeliveries that arrive in different batches count once;
* the surviving rows are written under ``epoch=<id>`` with dynamic partition
  overwrite, so a retried epoch replaces its own output instead of adding a
  second copy; rows are sorted by day inside the files, so the day filter
  skips row groups;
* the micro-batch is persisted while its outputs are written and released
  afterwards, so the source is read once per epoch;
* results are aggregated from the stored rows, so exact distinct counts stay
  exact without unbounded streaming state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.sinks.tables import table_exists, write_table

EPOCH = "epoch"


def unseen(batch: DataFrame, stored_path: str, key: Sequence[str], epoch_id: int, prune_on: Sequence[str] = ()) -> DataFrame:
    """Rows of ``batch`` whose ``key`` was not stored by another epoch.

    ``prune_on`` names columns of the stored table; only stored rows holding
    the batch's values of those columns are compared (a filter pushed to the
    Parquet scan)."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(key))
    if not table_exists(spark, stored_path):
        return fresh
    stored = spark.read.parquet(stored_path).where(F.col(EPOCH) != epoch_id)
    for c in prune_on:
        values = [r[0] for r in batch.select(c).distinct().collect()]
        stored = stored.where(F.col(c).isin(values))
    return fresh.join(stored.select(*key).distinct(), list(key), "left_anti")


def write_epoch(df: DataFrame, path: str, epoch_id: int, sort_by: Sequence[str] = ()) -> None:
    """Write one epoch's rows, replacing an earlier attempt of the same epoch."""
    out = df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    write_table(out, path, "overwrite_partitions", [EPOCH], rebalance=False)


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    return q


def hour_of(ts: str) -> F.Column:
    return F.date_trunc("hour", F.col(ts))


# ------------------------------------------------------------------ clickstream: hourly page views
def page_view_batch(late_hours: int = 24) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Split a clickstream batch into counted views and late rows of every kind."""

    def split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_view = F.coalesce(F.col("event_kind") == "action", F.lit(False))
        lag = F.unix_micros("load_ts") - F.unix_micros("action_ts")
        is_late = F.coalesce(lag > late_hours * 3600 * 1_000_000, F.lit(False))
        rows = batch.select(
            "action_id",
            "site_id",
            "visit_id",
            "event_kind",
            "action_ts",
            "load_ts",
            hour_of("action_ts").alias("hour"),
            F.to_date("action_ts").alias("day"),
        )
        return rows.where(~is_late & is_view), rows.where(is_late)

    return split


def hourly_page_views_handler(counted_path: str, late_path: str, late_hours: int = 24):
    split = page_view_batch(late_hours)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("action_id", "site_id", "visit_id", "event_kind", "action_ts", "load_ts").persist()
        try:
            counted, late = split(rows)
            counted = unseen(counted, counted_path, ["action_id"], epoch_id, prune_on=["day"])
            late = unseen(late, late_path, ["action_id"], epoch_id, prune_on=["day"])
            write_epoch(counted, counted_path, epoch_id, ["day"])
            write_epoch(late, late_path, epoch_id, ["day"])
        finally:
            rows.unpersist()

    return handle


def hourly_page_views(spark: SparkSession, counted_path: str) -> DataFrame:
    """Result of the hourly stream: views and distinct visits per site and hour."""
    counted = spark.read.parquet(counted_path)
    return counted.groupBy("site_id", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("views"),
        F.count_distinct("visit_id").cast("bigint").alias("visits"),
    )


# ------------------------------------------------------------------ e-mail: hourly link hits
SEND_KEY = ["delivery_id", "recipient_id", "message_id", "url_id", "logged_at"]


def campaign_hits_handler(deliveries: DataFrame, hits_path: str):
    dels = deliveries.select("delivery_id", F.col("tracking_url_id").alias("url_id"), "click_type").distinct()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sends = batch.select(*SEND_KEY).withColumn("hour", hour_of("logged_at")).withColumn("day", F.to_date("logged_at"))
        fresh = unseen(sends, hits_path, SEND_KEY, epoch_id, prune_on=["day"])
        enriched = fresh.join(dels, ["delivery_id", "url_id"], "left")
        write_epoch(enriched, hits_path, epoch_id, ["day"])

    return handle


def campaign_hits(spark: SparkSession, hits_path: str) -> DataFrame:
    hits = spark.read.parquet(hits_path)
    return hits.groupBy("delivery_id", "hour", "click_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("hits"),
        F.count_distinct("recipient_id").cast("bigint").alias("recipients"),
    )

