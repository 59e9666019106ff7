"""Shared plumbing of the jobs: write a table, count it while writing, audit.

A job builds its result lazily, writes it once (the row count is taken with
``DataFrame.observe`` during that write, so the plan is not run twice) and
appends a job audit row, also when the write fails.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakemart.session import scratch_path, table_path
from lakemart.sinks.tables import publish_table, write_table
from lakemart.state.audit import now_utc, run_audited
from lakemart.state.switched import SwitchedFolder

JOB_AUDIT_TABLE = "job_audit"


def observed(obs: Observation, name: str, df: DataFrame, fallback=None):
    """A metric collected by ``observe`` during an action.

    When the optimiser replaced an empty plan, the metrics never ran; the
    value is then recomputed from ``fallback`` (a function of ``df``), which
    only happens for such plans."""
    try:
        row = obs.get
        if name in row:
            return row[name]
    except Exception:
        pass
    return fallback(df) if fallback is not None else None


def write_counted(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    rebalance: bool = True,
) -> int:
    """Write ``df`` and return the number of rows written."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("n")), path, mode, partition_by, fmt, rebalance)
    return int(observed(obs, "n", df, lambda d: d.count()))


def run_table_job(
    spark: SparkSession,
    job_name: str,
    target: str,
    build: Callable[[], DataFrame],
    zone: str = "curated",
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    clock: Callable[[], dt.datetime] = now_utc,
    raise_on_failure: bool = True,
    rebalance: bool = True,
) -> DataFrame:
    """Build, write (``mode``) and audit one table.

    An overwrite fills a new folder and then points the catalog table
    ``<zone>_<target>`` to it, so readers see the old rows or the new ones.  It
    returns the table read back; an append returns the batch that was appended.
    ``rebalance=False`` is for a result that already lies together by ``partition_by``."""
    path = table_path(spark, zone, target)
    audit = table_path(spark, "audit", JOB_AUDIT_TABLE)
    written: list[str] = []

    def work() -> int:
        if mode != "overwrite":
            # stored first, so that the batch is computed once
            written.append(scratch_path(spark, target))
            n = write_counted(build(), written[0])
            write_table(spark.read.parquet(written[0]), path, mode, partition_by)
            return n
        with SwitchedFolder(spark, path).replacing() as folder:
            n = write_counted(build(), folder, mode, partition_by, rebalance=rebalance)
        publish_table(spark, catalog_name(zone, target), folder)
        written.append(folder)
        return n

    run_audited(
        spark,
        job_name,
        f"{zone}.{target}",
        audit,
        work,
        clock=clock,
        raise_on_failure=raise_on_failure,
    )
    return spark.read.parquet(written[0])


def catalog_name(zone: str, target: str) -> str:
    return f"{zone}_{target}"


def fixed_clock(value: dt.datetime) -> Callable[[], dt.datetime]:
    """A clock that always returns ``value`` (runs whose times are parameters)."""
    return lambda: value


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc)
