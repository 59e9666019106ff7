"""Append-only audit logs for jobs and ingestion entries.

Every job appends exactly one row, whether it succeeds or fails; the row is
written before a failure is re-raised.
"""

from __future__ import annotations

import datetime as dt
import threading
import traceback
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JOB_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
        T.StructField("app_id", T.StringType()),
    ]
)

INGEST_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("entry", T.StringType()),
        T.StructField("ingest_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("duration_seconds", T.DoubleType()),
    ]
)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(path, threading.Lock())


def append_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType, path: str) -> DataFrame:
    """Append rows of a declared schema to an audit table; returns the batch.

    Jobs of one application that run concurrently append one at a time: two
    appends to one folder would share its temporary commit folder."""
    df = spark.createDataFrame(rows, schema)
    with _lock_for(path):
        df.coalesce(1).write.mode("append").parquet(path)
    return df


@dataclass
class JobResult:
    job_name: str
    target_table: str
    status: str
    row_count: int | None
    started_at: dt.datetime
    ended_at: dt.datetime
    error: str | None

    def as_row(self, app_id: str | None) -> tuple:
        return (
            self.job_name,
            self.target_table,
            self.status,
            self.row_count,
            self.started_at,
            self.ended_at,
            self.error,
            app_id,
        )


def run_audited(
    spark: SparkSession,
    job_name: str,
    target_table: str,
    audit_path: str,
    work: Callable[[], int],
    clock: Callable[[], dt.datetime] = now_utc,
    raise_on_failure: bool = True,
) -> JobResult:
    """Run ``work`` (which writes its table and returns the row count) and
    append one audit row with its outcome.  A failure is recorded, then
    re-raised unless ``raise_on_failure`` is False."""
    started = clock()
    try:
        n = work()
        status, err = "ok", None
    except Exception as exc:  # recorded below, then re-raised
        n, status, err = None, "failed", "".join(traceback.format_exception_only(type(exc), exc)).strip()
        failure = exc
    else:
        failure = None
    ended = max(clock(), started)
    result = JobResult(job_name, target_table, status, n, started, ended, err)
    append_rows(spark, [result.as_row(spark.sparkContext.applicationId)], JOB_AUDIT_SCHEMA, audit_path)
    if failure is not None and raise_on_failure:
        raise failure
    return result
