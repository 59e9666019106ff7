"""The daily run: clean the raw clickstream once, then every mart job, each audited.

The clean clickstream (one row per action, partitioned by day) is written
first and read by the clickstream marts, so the deduplication shuffle runs
once for all of them.  Independent jobs run a few at a time.  A failed job
gets its audit row and does not stop the others; the run raises at the end,
after writing the audit, if any job failed.  Mart jobs overwrite their
tables, so a rerun replaces rather than duplicates them.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakemart.plans import campaigns, entities, web
from lakemart.plans.common import fixed_clock, utc
from lakemart.session import table_path
from lakemart.state.audit import append_rows, now_utc

DAILY_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

#: Time stamped on a run unless the caller passes a clock, so that a rerun gives equal audit rows.
RUN_CLOCK = utc(2025, 7, 1)

Job = tuple[str, str, Callable[[SparkSession, str], DataFrame]]

DAILY_JOBS: tuple[Job, ...] = (
    ("visit_summary", "curated.visit_summary", web.visit_summary),
    ("page_mart", "curated.page_mart", web.page_mart),
    ("service_usage_mart", "curated.service_usage", web.service_usage_mart),
    ("campaign_mart", "curated.campaign_mart", campaigns.campaign_mart),
    ("entity_mart", "curated.entity_mart", entities.entity_mart),
    ("star_model", "curated.star_fact_usage", entities.star_model),
)


class DailyRunError(RuntimeError):
    pass


def _run_one(spark: SparkSession, source_dir: str, job: Job, clock: Callable[[], dt.datetime]) -> tuple:
    name, target, fn = job
    started = clock()
    try:
        n, status = fn(spark, source_dir).count(), "ok"
    except Exception:
        traceback.print_exc()
        n, status = None, "failed"
    return (name, target, status, n, started, max(clock(), started))


def run_jobs(
    spark: SparkSession,
    source_dir: str,
    jobs: Sequence[Job] = DAILY_JOBS,
    clock: Callable[[], dt.datetime] = now_utc,
    max_workers: int = 3,
) -> tuple[DataFrame, list[str]]:
    """Run ``jobs`` (a few concurrently); returns this run's audit rows and the failed job names."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        rows = list(pool.map(lambda j: _run_one(spark, source_dir, j, clock), jobs))
    failed = [r[0] for r in rows if r[2] == "failed"]
    audit = append_rows(spark, rows, DAILY_AUDIT_SCHEMA, table_path(spark, "audit", "daily_run"))
    return audit, failed


def daily_jobs(clean: Callable[[], DataFrame]) -> tuple[Job, ...]:
    """The mart jobs; those on the clickstream read the table that ``clean`` returns.

    If ``clean`` raises, these jobs fail and the others still run."""

    def on_clean(mart: Callable[..., DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        return lambda spark, source_dir: mart(spark, source_dir, clean=clean())

    shared = {"visit_summary": on_clean(web.visit_summary), "page_mart": on_clean(web.page_mart)}
    return tuple((name, target, shared.get(name, job)) for name, target, job in DAILY_JOBS)


def lake_daily_run(
    spark: SparkSession, source_dir: str, clock: Callable[[], dt.datetime] = fixed_clock(RUN_CLOCK)
) -> DataFrame:
    """Clean the clickstream once, then rebuild the web, campaign and entity
    marts from ``source_dir``; one audit row per mart job, stamped by ``clock``."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        clean = pool.submit(web.clickstream_dedupe, spark, source_dir)
        audit, failed = run_jobs(spark, source_dir, daily_jobs(clean.result), clock)
    if failed:
        raise DailyRunError(f"daily run jobs failed: {', '.join(failed)}")
    return audit
