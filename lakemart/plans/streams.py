"""Streaming jobs over the lake's raw tables, each run until the available
input is processed (``availableNow``), with its checkpoint under a run folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import topics as topic_jobs
from lakemart.session import read_input, scratch_path
from lakemart.streaming import feeds, incremental


def _stream_of(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files.  A table stored as one
    file is streamed from its folder with a file-name filter."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def topic_to_raw_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed consumer as a stream over the message log."""
    schemas = topic_jobs.registry_snapshot(read_input(spark, source_dir, "schema_versions"))
    root = scratch_path(spark, "consumer-stream")
    stream = _stream_of(spark, _table_path(source_dir, "topic_messages"))
    raw = feeds.raw_consumer_stream(stream, schemas, root, lambda: topic_jobs.RUN_CLOCK)
    return feeds.raw_table(spark, raw)


def raw_to_curated_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-feed curation per micro-batch over the raw table read as a stream."""
    sv = read_input(spark, source_dir, "schema_versions")
    root = scratch_path(spark, "curation-stream")
    raw = feeds.raw_consumer_stream(
        _stream_of(spark, _table_path(source_dir, "topic_messages")),
        topic_jobs.registry_snapshot(sv),
        root,
        lambda: topic_jobs.RUN_CLOCK,
    )
    curated = os.path.join(root, "curated")
    feeds.curation_stream(_stream_of(spark, raw), "users", sv, curated)
    return feeds.curated_view(spark, curated, "users", topic_jobs.RUN_CLOCK)


def hourly_page_views_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views and distinct visits per site and hour; late rows set aside."""
    root = scratch_path(spark, "hourly-views")
    counted, late = os.path.join(root, "counted_views"), os.path.join(root, "late_rows")
    incremental.run_available(
        _stream_of(spark, _table_path(source_dir, "site_actions")),
        incremental.hourly_page_views_handler(counted, late),
        os.path.join(root, "_checkpoint"),
    )
    return incremental.hourly_page_views(spark, counted)


def live_campaign_hits_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracked link hits and distinct recipients per delivery, hour and click type."""
    root = scratch_path(spark, "campaign-hits")
    hits = os.path.join(root, "hits")
    incremental.run_available(
        _stream_of(spark, _table_path(source_dir, "mail_sends")),
        incremental.campaign_hits_handler(read_input(spark, source_dir, "mail_deliveries"), hits),
        os.path.join(root, "_checkpoint"),
    )
    return incremental.campaign_hits(spark, hits)
