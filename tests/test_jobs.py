"""Job-level behaviour: audit rows on success and failure, failing inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakemart.operators import star
from lakemart.operators.checks import SourceCheckError
from lakemart.plans import daily, entities
from lakemart.session import read_input, table_path


def test_failed_job_is_audited_and_others_still_run(spark, small_dir):
    def broken(spark, source_dir):
        raise ValueError("made-up failure for the test")

    jobs = (
        ("broken", "curated.none", broken),
        ("latest_address", "work.x", entities.latest_address_per_account),
    )
    audit, failed = daily.run_jobs(spark, small_dir, jobs)
    rows = {r["job_name"]: r for r in audit.collect()}
    assert failed == ["broken"]
    assert rows["broken"]["status"] == "failed" and rows["broken"]["row_count"] is None
    assert rows["latest_address"]["status"] == "ok" and rows["latest_address"]["row_count"] > 0
    assert all(r["started_at"] <= r["ended_at"] for r in rows.values())


def test_failed_clean_up_fails_only_the_marts_that_read_it(spark, small_dir):
    def clean():
        raise ValueError("made-up failure for the test")

    jobs = [job for job in daily.daily_jobs(clean) if job[0] in ("visit_summary", "page_mart", "service_usage_mart")]
    _, failed = daily.run_jobs(spark, small_dir, jobs)
    assert failed == ["visit_summary", "page_mart"]


def test_finance_input_may_lack_a_measure(spark, small_dir):
    inputs = [read_input(spark, small_dir, name) for name in ("establishments", "accounts")]
    siren = star.fact_table(*inputs, star.period_of("20250531")).first()["siren"]
    # made-up figures: text amounts, one of them unreadable
    finances = spark.createDataFrame([(siren, "12.5", "x"), (siren, "n/a", "y")], "siren string, signed_amount string, note string")
    fact = star.fact_table(*inputs, star.period_of("20250531"), finances).where(F.col("siren") == siren).first()
    assert (fact["signed_amount"], fact["avg_revenue"]) == (12.5, None)


def test_star_job_with_a_missing_input_fails_without_storing_tables(spark, small_dir, tmp_root):
    for name in ("establishments", "accounts", "departments"):
        read_input(spark, small_dir, name).write.parquet(os.path.join(tmp_root, f"{name}.parquet"))
    before = spark.read.parquet(table_path(spark, "audit", "job_audit")).count() if os.path.isdir(
        table_path(spark, "audit", "job_audit")
    ) else 0
    with pytest.raises(SourceCheckError, match="postal_addresses"):
        entities.star_model(spark, tmp_root)
    audit = spark.read.parquet(table_path(spark, "audit", "job_audit"))
    assert audit.count() == before + 1
    last = audit.where(F.col("job_name") == "star_model").orderBy(F.col("started_at").desc()).first()
    assert last["status"] == "failed" and "postal_addresses" in last["error"]
    if spark.catalog.tableExists("curated_star_fact_usage"):
        assert spark.table("curated_star_fact_usage").count() > 0
    report = spark.read.parquet(table_path(spark, "audit", "source_checks"))
    assert report.where((F.col("table_name") == "postal_addresses") & F.col("row_count").isNull()).count() >= 1
