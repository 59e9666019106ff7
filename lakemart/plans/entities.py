"""Entity-registry jobs: entity mart, match candidates, addresses, star schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators import checks, entities, star
from lakemart.operators.relational import asc, desc, rank_within
from lakemart.plans.common import catalog_name, run_table_job, write_counted
from lakemart.session import read_input, table_path
from lakemart.sinks.tables import publish_table, table_exists, write_table
from lakemart.state.audit import run_audited
from lakemart.state.switched import SwitchedFolder

REGISTRY_TABLES = ("establishments", "accounts", "postal_addresses", "departments")
DEFAULT_RUN_DATE = "20250531"


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_input(spark, source_dir, name)


def entity_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """One account and location per in-scope establishment; overwrites the entity mart."""

    def build() -> DataFrame:
        return entities.resolve_entities(*(_read(spark, source_dir, n) for n in REGISTRY_TABLES))

    return run_table_job(spark, "entity_mart", "entity_mart", build)


def entity_match_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate account of each in-scope establishment, with its tier."""
    return entities.match_candidates(_read(spark, source_dir, "establishments"), _read(spark, source_dir, "accounts"))


def latest_address_per_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's current (newest) postal address."""
    return entities.latest_address(_read(spark, source_dir, "postal_addresses"))


def addresses_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address rows per department prefix, stored as a table."""
    return run_table_job(
        spark,
        "addresses_by_department",
        "addresses_by_department",
        lambda: entities.addresses_by_department(_read(spark, source_dir, "postal_addresses")),
        zone="work",
    )


def _optional(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    path = os.path.join(source_dir, f"{name}.parquet")
    return spark.read.parquet(path) if table_exists(spark, path) else None


def source_checks(
    spark: SparkSession,
    source_dir: str,
    required: tuple[str, ...] = REGISTRY_TABLES,
) -> DataFrame:
    """Report presence and row counts of the registry inputs; append the report
    to the validation table, then fail if a required input is missing or empty."""
    inputs = {name: _optional(spark, source_dir, name) for name in required}
    report = checks.source_report(spark, inputs)
    rows = report.collect()
    batch = spark.createDataFrame(rows, checks.REPORT_SCHEMA)
    write_counted(batch, table_path(spark, "audit", "source_checks"), mode="append")
    bad = checks.failed_inputs(rows, required)
    if bad:
        raise checks.SourceCheckError(f"required inputs missing or empty: {', '.join(bad)}")
    return batch


def _star_frames(
    spark: SparkSession, source_dir: str, run_date: str, finance_table: str | None = None
) -> dict[str, DataFrame]:
    period = star.period_of(run_date)
    est, acc, addr, deps = (_read(spark, source_dir, n) for n in REGISTRY_TABLES)
    finances = _optional(spark, source_dir, finance_table) if finance_table else None
    entity_dim = star.entity_dimension(est, acc, period)
    return {
        "entity": entity_dim,
        "time": star.time_dimension(spark, period),
        "location": star.location_dimension(entity_dim, addr, deps, period),
        "fact": star.fact_table(est, acc, period, finances),
    }


def star_entity_dimension(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return _star_frames(spark, source_dir, run_date)["entity"]


def star_location_dimension(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return _star_frames(spark, source_dir, run_date)["location"]


def star_model(
    spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE, finance_table: str | None = None
) -> DataFrame:
    """Check inputs, then build and overwrite the three dimensions and the fact
    table, with one audit row; on failure the audit records it and the error
    is raised, and no table is replaced by an empty one.

    ``finance_table`` names the input with each company's yearly figures; without
    it, or if it is absent, the fact's two measures are NULL."""
    tables = {"entity": "star_dim_entity", "time": "star_dim_time", "location": "star_dim_location", "fact": "star_fact_usage"}
    model = SwitchedFolder(spark, table_path(spark, "curated", "star_model"))

    def work() -> int:
        source_checks(spark, source_dir)
        counts = {}
        # the four tables are replaced together
        with model.replacing() as folder:
            for name, df in _star_frames(spark, source_dir, run_date, finance_table).items():
                counts[name] = write_counted(df, os.path.join(folder, name))
                if counts[name] == 0:
                    raise checks.SourceCheckError(f"star table {name} would be empty")
        for name, table in tables.items():
            publish_table(spark, catalog_name("curated", table), os.path.join(folder, name))
        return counts["fact"]

    run_audited(spark, "star_model", "curated.star_fact_usage", table_path(spark, "audit", "job_audit"), work)
    return spark.read.parquet(os.path.join(model.current(), "fact"))


def customer_portfolio_report(
    spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE, finance_table: str = "finances"
) -> DataFrame:
    """Portfolio by region and sub-category, from the stored star tables; replaces the run's period in the report table."""
    star_model(spark, source_dir, run_date, finance_table)
    fact, entity, location = (spark.table(catalog_name("curated", f"star_{name}")) for name in ("fact_usage", "dim_entity", "dim_location"))
    report = star.portfolio(fact, entity, location, _read(spark, source_dir, "accounts"))
    path, period = table_path(spark, "curated", "customer_portfolio"), star.period_of(run_date).key
    write_table(report.withColumn("period", F.lit(period)), path, "overwrite_partitions", ["period"], rebalance=False)
    publish_table(spark, catalog_name("curated", "customer_portfolio"), path)
    return spark.read.parquet(path).where(F.col("period") == period).drop("period")


def star_mart(spark: SparkSession, source_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Flat mart over the star schema, written to its own curated table."""

    def build() -> DataFrame:
        f = _star_frames(spark, source_dir, run_date)
        return star.star_mart(f["fact"], f["entity"], f["location"])

    return run_table_job(spark, "star_mart", "star_mart", build)


def address_recency_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every postal address numbered per account, newest first (NULL dates
    last; ties by postal code, then city), for reviewing address histories."""
    addr = _read(spark, source_dir, "postal_addresses").select("account_code", "postal_code", "city", "recorded_at")
    ranked = rank_within(addr, ["account_code"], [desc("recorded_at"), asc("postal_code"), asc("city")])
    return ranked.select("account_code", "postal_code", "city", "recorded_at", ranked["rank"].cast("int").alias("rank"))
