"""Catalog tables: marts switched to a new version, and the registry refreshed night by night."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakemart.operators.relational import union_aligned
from lakemart.operators.web import usage_trend
from lakemart.plans import marts, registry
from lakemart.plans.ingest import IngestError
from lakemart.session import read_input
from lakemart.sinks.tables import publish_table
from lakemart.sources.jdbc import CatalogSource
from lakemart.state.marks import MarkStore
from tests.helpers import bag


def test_a_catalog_table_follows_its_newest_files(spark, tmp_root):
    frames = [spark.range(3), spark.range(5), spark.range(2).withColumn("more", F.lit("x"))]
    for i, frame in enumerate(frames):
        frame.write.parquet(f"{tmp_root}/{i}")
        publish_table(spark, "followed_table", f"{tmp_root}/{i}")
        assert spark.table("followed_table").columns == frame.columns
        assert spark.table("followed_table").count() == frame.count()


def test_marts_are_profiled_by_their_catalog_names(spark, small_dir):
    first = marts.mart_catalog_profile(spark, small_dir).collect()
    assert {r["mart"] for r in first} == {mart for mart, *_ in marts.MARTS}
    for mart, name, job in marts.MARTS:
        own = {r["column_name"]: r for r in first if r["mart"] == mart}
        made = job(spark, small_dir)
        assert list(own) == made.columns == spark.table(name).columns
        nulls = made.select([F.count_if(F.col(c).isNull()).alias(c) for c in made.columns]).first().asDict()
        assert {c: r["null_count"] for c, r in own.items()} == nulls
        assert {r["row_count"] for r in own.values()} == {made.count()}


def _night(spark, small_dir, day):
    """The source as it was on a day: later changes to accounts are missing."""
    tables = {name: read_input(spark, small_dir, name) for name in registry.REGISTRY_TABLES}
    later = F.col("updated_at") > F.lit(day)
    tables["accounts"] = tables["accounts"].select(
        "account_code", "siren", "siret", F.when(later, "C").otherwise(F.col("account_state")).alias("account_state"),
        F.when(later, F.lit(day)).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return CatalogSource(tables)


def test_registry_is_refreshed_from_changes(spark, small_dir, tmp_root):
    days = [dt.datetime(2025, month, 1) for month in (2, 4, 7)]
    accounts = read_input(spark, small_dir, "accounts")

    def run(day):
        mart = registry.refresh_registry(spark, _night(spark, small_dir, day), tmp_root, clock=lambda: day)
        return bag(map(tuple, mart.collect())), bag(map(tuple, spark.table("registry_accounts").collect()))

    first = run(days[0])
    assert run(days[0]) == first
    run(days[1])

    # a night with a failed load changes neither the mart nor the other nights
    broken = _night(spark, small_dir, days[2])
    with pytest.raises(IngestError, match="departments"):
        registry.refresh_registry(spark, CatalogSource({k: v for k, v in broken.tables.items() if k != "departments"}), tmp_root)
    last = run(days[2])
    held = spark.table("registry_accounts").select(*accounts.columns)
    assert bag(map(tuple, held.collect())) == bag(map(tuple, accounts.collect()))
    whole = registry.resolve_entities(*(read_input(spark, small_dir, name) for name in registry.REGISTRY_TABLES))
    assert last[0] == bag(map(tuple, whole.collect()))
    assert run(days[2]) == last
    jobs = spark.read.parquet(f"{tmp_root}/audit/job_audit").groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in jobs} == {"ok": 5, "failed": 1}
    assert spark.read.parquet(f"{tmp_root}/audit/ingest_audit").count() == 6 * 4
    assert MarkStore(spark, f"{tmp_root}/state").lookup("registry", "accounts", "updated_at") == accounts.agg(F.max("updated_at")).first()[0]


def test_history_is_aligned_by_name_or_rejected(spark):
    current = spark.createDataFrame([("v1", 5, dt.date(2025, 3, 2), "a", "s")], "visit_id string, seconds_spent bigint, visit_day date, service_name string, service_category string")
    old = spark.createDataFrame(
        [("s", "a", dt.date(2025, 1, 9), "v0", 1), ("s", "a", dt.date(2025, 2, 9), "v0", 1), ("s", "a", dt.date(2025, 2, 9), "v0", 1), ("s", None, dt.date(2025, 1, 9), "v0", 1)],
        "service_category string, service_name string, visit_day date, visit_id string, dropped int",
    )
    found = {(r["month"].month, r["service_name"]): tuple(r)[3:] for r in usage_trend(union_aligned(current, old)).collect()}
    assert found == {(1, "a"): (1, 1, None, 1), (2, "a"): (2, 1, None, 1), (3, "a"): (1, 1, 5, -1), (1, None): (1, 1, None, 1)}
    assert union_aligned(current, spark.createDataFrame([(7,)], "seconds_spent int")).count() == 2
    with pytest.raises(TypeError, match="seconds_spent"):
        union_aligned(current, spark.createDataFrame([("7",)], "seconds_spent string"))
