"""Jobs run twice, and rows that can't be read: nothing is lost and nothing fails."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakemart.operators import star, topics
from lakemart.plans import files, ingest
from lakemart.sources.files import Cast, typed_column
from lakemart.sources.jdbc import CatalogSource


def test_every_append_run_keeps_its_rows(spark, tmp_root):
    entry = ingest.ManifestEntry(
        "t", source_table="t", target_table="t", target_database="db", write_mode="append", target_full_name="appended_rows"
    )
    for start, run_id in ((10, "a"), (20, "b"), (20, "b")):
        ingest.ingest_manifest(spark, CatalogSource({"t": spark.range(start, start + 5)}), [entry], tmp_root, run_id=run_id)
    found = sorted(r["id"] for r in spark.table("appended_rows").collect())
    assert found == [*range(10, 15), *range(20, 25)]


def test_published_positions_never_repeat(spark, tmp_root):
    log = f"{tmp_root}/log"
    for _ in range(2):
        files.publish_to_log(files.topic_messages_of(spark.range(0, 40, 1, 4), "t"), log)
    rows = spark.read.parquet(log)
    assert rows.count() == rows.select("partition", "offset").distinct().count() == 80


def test_delta_filter_ignores_the_session_time_zone(spark):
    rows = spark.createDataFrame([("2025-01-01T11:00:00Z",), ("2025-01-01T13:00:00Z",)], "t string").select(F.to_timestamp("t").alias("t"))
    rows = spark.createDataFrame(rows.collect(), "t timestamp")
    mark = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    for split in (None, 2):
        entry = ingest.ManifestEntry(
            "t", source_table="t", target_table="t", ingest_type="delta", reference_column="t",
            partition_column="t" if split else None, num_partitions=split, partition_column_type="timestamp",
        )
        for zone in ("America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            try:
                assert ingest.read_batch(spark, CatalogSource({"t": rows}), entry, mark).count() == 1
            finally:
                spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_broken_text_and_numbers_do_not_stop_a_job(spark):
    # made up for the test: bytes that are no UTF-8
    log = spark.createDataFrame([(0, 0, bytearray(b'{"idVisit": "\xff"}')), (0, 1, bytearray(b'{"idVisit": 1}'))], "partition int, offset long, value binary")
    assert [r["kind"] for r in topics.route(log).orderBy("offset").collect()] == ["invalid", "visit"]
    seconds = spark.createDataFrame([("99999999999999999",), ("0",)], "s string")
    found = seconds.select(typed_column(F.col("s"), Cast("epoch_seconds")).alias("a"), typed_column(F.col("s"), Cast("epoch_millis")).alias("b"))
    assert [r["a"] is None for r in found.collect()] == [True, False]


def test_run_dates():
    assert star.period_of("2025-05-31").key == star.period_of("20250531").key == "2025_05"
    with pytest.raises(ValueError):
        star.period_of("May")
