"""Monthly star schema over the entity registry.

Period keys always use ``yyyy_MM`` (zero-padded month), so the entity,
location and fact keys agree for every month.  The location dimension
carries the account, and the mart joins on (entity key, account), so a
company with k accounts gives k mart rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.operators.entities import DEFAULT_GEO, GeoConfig, latest_address, with_geography
from lakemart.operators.relational import conform_schema


@dataclass(frozen=True)
class Period:
    """Period keys of a run date ``yyyyMMdd``."""

    run_date: str

    @property
    def date(self) -> dt.date:
        return dt.datetime.strptime(self.run_date, "%Y%m%d").date()

    @property
    def year(self) -> str:
        return f"{self.date.year:04d}"

    @property
    def month(self) -> str:
        return f"{self.date.month:02d}"

    @property
    def key(self) -> str:
        return f"{self.year}_{self.month}"


def period_of(run_date: str | None) -> Period:
    """The run date's period, from ``yyyyMMdd`` or ``yyyy-MM-dd``; today for None.

    Anything else raises ValueError."""
    day = dt.date.today() if run_date is None else dt.date.fromisoformat(run_date)
    return Period(day.strftime("%Y%m%d"))


def entity_set(establishments: DataFrame) -> DataFrame:
    """Active, in-scope head offices with a company id."""
    return establishments.where(
        (F.col("admin_state") == "A")
        & (F.col("in_scope") == "1")
        & F.coalesce(F.col("is_head_office"), F.lit(False))
        & F.col("siren").isNotNull()
    )


def entity_dimension(establishments: DataFrame, accounts: DataFrame, period: Period) -> DataFrame:
    """Entity dimension: head office x account of its company (or one row with
    a NULL account), with period keys and a boolean group-head flag."""
    est = entity_set(establishments).select("siret", "siren", "legal_name", "sub_category", "is_group_head")
    acc = accounts.select(F.col("siren").alias("_asiren"), "account_code")
    joined = est.join(acc, est.siren == acc._asiren, "left")
    return joined.select(
        F.concat(F.lit(period.key + "_"), F.col("siren")).alias("entity_key"),
        F.lit(period.year).alias("year"),
        F.lit(period.key).alias("year_month"),
        "siret",
        "siren",
        "legal_name",
        "sub_category",
        F.coalesce(F.col("is_group_head"), F.lit(False)).alias("is_group_head"),
        "account_code",
    )


def time_dimension(spark: SparkSession, period: Period) -> DataFrame:
    """One row: period, year and month strings."""
    schema = T.StructType(
        [
            T.StructField("period", T.StringType(), False),
            T.StructField("year", T.StringType(), False),
            T.StructField("month", T.StringType(), False),
        ]
    )
    return spark.createDataFrame([(period.key, period.year, period.month)], schema)


def location_dimension(
    entity_dim: DataFrame,
    addresses: DataFrame,
    departments: DataFrame,
    period: Period,
    geo: GeoConfig = DEFAULT_GEO,
) -> DataFrame:
    """Per entity row with an account: the account's newest address and its geography."""
    rows = entity_dim.where(F.col("account_code").isNotNull()).select("entity_key", "account_code").distinct()
    addr = latest_address(addresses)
    located = with_geography(rows.join(addr, "account_code", "left"), departments, geo)
    return located.select(
        "entity_key",
        "account_code",
        F.lit(period.key).alias("period"),
        "postal_code",
        "department_code",
        "city",
        F.lit(0).cast("bigint").alias("population"),
        "region_name",
    )


FINANCE_SCHEMA = (
    T.StructType().add("siren", T.StringType()).add("avg_revenue", T.DoubleType()).add("signed_amount", T.DoubleType())
)


def fact_table(
    establishments: DataFrame,
    accounts: DataFrame,
    period: Period,
    finances: DataFrame | None = None,
) -> DataFrame:
    """One row per company of the entity set: account count and, when a finance
    input (``FINANCE_SCHEMA``) is given, its measures.  A measure that the input
    lacks is NULL."""
    companies = entity_set(establishments).select("siren").distinct()
    counts = accounts.groupBy("siren").agg(F.count_distinct("account_code").alias("_n"))
    fact = companies.join(counts, "siren", "left")
    if finances is not None:
        fin = conform_schema(finances, FINANCE_SCHEMA).groupBy("siren").agg(
            F.avg("avg_revenue").alias("avg_revenue"), F.sum("signed_amount").alias("signed_amount")
        )
        fact = fact.join(fin, "siren", "left")
    else:
        fact = fact.withColumn("avg_revenue", F.lit(None)).withColumn("signed_amount", F.lit(None))
    return fact.select(
        F.concat(F.lit(period.key + "_"), F.col("siren")).alias("fact_key"),
        F.lit(period.key).alias("period"),
        "siren",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("account_count"),
        F.col("avg_revenue").cast("double"),
        F.col("signed_amount").cast("double"),
    )


def split_key(key: str = "fact_key") -> tuple[F.Column, F.Column]:
    """(period, company) recovered from a ``yyyy_MM_company`` key."""
    k = F.col(key)
    return F.substring_index(k, "_", 2).alias("period"), F.substring_index(k, "_", -1).alias("siren")


def star_mart(fact: DataFrame, entity_dim: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Flat mart: fact companies with entity attributes and each account's location."""
    f = fact.select("fact_key", "siren").distinct()
    e = entity_dim.select("entity_key", "legal_name", "sub_category", "is_group_head", "account_code")
    loc = location_dim.select("entity_key", "account_code", "city", "region_name")
    out = f.join(e, f.fact_key == e.entity_key, "left").join(loc, ["entity_key", "account_code"], "left")
    return out.select(
        "siren",
        "legal_name",
        "sub_category",
        "city",
        "region_name",
        "account_code",
        F.when(F.coalesce(F.col("is_group_head"), F.lit(False)), F.lit(1)).otherwise(F.lit(0)).alias("is_group_head"),
    )


def portfolio(fact: DataFrame, entity_dim: DataFrame, location_dim: DataFrame, accounts: DataFrame) -> DataFrame:
    """Companies, customers, revenue and signed loans per region and sub-category, per region, and in total.

    A company counts once in each region where one of its accounts is, or in the
    region NULL, and once in the total.  Amounts are summed as decimals, so that the
    order of the rows doesn't matter."""
    keys = entity_dim.groupBy(F.col("entity_key").alias("fact_key")).agg(F.min_by("sub_category", "siret").alias("sub_category"))
    active = accounts.where(F.col("account_state") == "A").select("siren", F.lit(1).alias("_active")).distinct()
    regions = location_dim.where(F.col("region_name").isNotNull()).select(F.col("entity_key").alias("fact_key"), "region_name").distinct()
    amount = [F.col(c).cast("decimal(30,6)").alias(c) for c in ("avg_revenue", "signed_amount")]
    companies = fact.select("fact_key", "siren", *amount).join(keys, "fact_key", "left").join(active, "siren", "left")
    measures = {
        "companies": F.count(F.lit(1)),
        "customers": F.count("_active"),
        "revenue": F.sum("avg_revenue"),
        "revenue_known": F.count("avg_revenue"),
        "signed": F.sum("signed_amount"),
    }
    cells = companies.join(regions, "fact_key", "left").groupBy("region_name", "sub_category").agg(*[m.alias(name) for name, m in measures.items()])
    # a company has one sub-category, so a region is the sum of its cells
    by_region = cells.groupBy("region_name").agg(*[F.sum(name).alias(name) for name in measures])
    total = companies.agg(*[m.alias(name) for name, m in measures.items()]).where(F.col("companies") > 0)
    levels = {"cell": cells, "region": by_region, "total": total}
    nothing = F.lit(None).cast("string")
    parts = [
        rows.select(
            F.lit(level).alias("level"),
            *[F.col(c) if c in rows.columns else nothing.alias(c) for c in ("region_name", "sub_category")],
            *[F.col(name).cast("double" if name in ("revenue", "signed") else "bigint").alias(name) for name in measures],
        )
        for level, rows in levels.items()
    ]
    return reduce(DataFrame.unionByName, parts)
