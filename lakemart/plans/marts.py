"""The marts as users find them in the catalog, and a profile of their columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.plans import campaigns, entities, web
from lakemart.plans.common import catalog_name, fixed_clock
from lakemart.plans.daily import RUN_CLOCK, DailyRunError, Job, run_jobs
from lakemart.session import table_path
from lakemart.state.audit import append_rows

#: Each mart's job, its catalog table and the function that rebuilds it.
MARTS: tuple[Job, ...] = (
    ("visit_mart", catalog_name("curated", "visit_mart"), web.visit_mart),
    ("page_mart", catalog_name("curated", "page_mart"), web.page_mart),
    ("service_usage_mart", catalog_name("curated", "service_usage"), web.service_usage_mart),
    ("campaign_mart", catalog_name("curated", "campaign_mart"), campaigns.campaign_mart),
    ("entity_mart", catalog_name("curated", "entity_mart"), entities.entity_mart),
    ("star_model", catalog_name("curated", "star_fact_usage"), entities.star_model),
    ("star_mart", catalog_name("curated", "star_mart"), entities.star_mart),
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("null_count", T.LongType(), False),
    ]
)
HISTORY_SCHEMA = T.StructType([*PROFILE_SCHEMA.fields, T.StructField("profiled_at", T.TimestampType(), False)])


def profile(table: DataFrame, mart: str) -> list[tuple]:
    """Name, type, rows and NULLs of every column, counted in one pass over the table."""
    counts = table.agg(F.count(F.lit(1)), *[F.count(F.col(f"`{column}`")) for column in table.columns]).first()
    return [(mart, name, kind, counts[0], counts[0] - held) for (name, kind), held in zip(table.dtypes, counts[1:], strict=True)]


def mart_catalog_profile(spark: SparkSession, source_dir: str, clock: Callable[[], dt.datetime] = fixed_clock(RUN_CLOCK)) -> DataFrame:
    """Rebuild all marts, then profile each as its catalog table shows it; the profile is also added to a history."""
    _, failed = run_jobs(spark, source_dir, MARTS, clock)
    if failed:
        raise DailyRunError(f"marts not rebuilt: {', '.join(failed)}")
    rows = [row for mart, name, _ in MARTS for row in profile(spark.table(name), mart)]
    append_rows(spark, [(*row, clock()) for row in rows], HISTORY_SCHEMA, table_path(spark, "audit", "mart_profiles"))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
