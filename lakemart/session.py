"""Session-level helpers: where jobs keep their tables and checkpoints.

A job never picks a machine-local folder on a cluster.  All durable output
goes under a *lake root* that the session names:

* ``lakemart.lake.dir`` if the caller set it, else
* ``<spark.checkpoint.dir>/lakemart-lake``.

Only in local mode, when neither is set, a fresh temporary folder is created
and registered as the checkpoint directory (this is what tests rely on).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "lakemart.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_CONF = "lakemart.checkpoint.dir"
#: Spark's setting to remove an action's shuffle files when it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows that go to a Python worker at once; long texts by the ten thousand take hundreds of megabytes.
BATCH_ROWS_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; when it is unset and the master is local,
    a new temporary folder is made and registered.  On a cluster the setting
    is required, because a local folder would not survive a lost executor.
    """
    value = _conf(spark, CHECKPOINT_CONF) or _conf(spark, LOCAL_CHECKPOINT_CONF)
    if value is None:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster"
            )
        # spark.checkpoint.dir cannot be changed on a running session; the
        # folder is registered with the context and remembered in our setting
        value = tempfile.mkdtemp(prefix="lakemart-ckpt-")
        spark.conf.set(LOCAL_CHECKPOINT_CONF, value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def lake_dir(spark: SparkSession) -> str:
    """Root folder of the lake tables that jobs write."""
    value = _conf(spark, LAKE_DIR_CONF)
    if value is None:
        value = os.path.join(checkpoint_dir(spark), "lakemart-lake")
        spark.conf.set(LAKE_DIR_CONF, value)
    return value


def table_path(spark: SparkSession, zone: str, name: str) -> str:
    """Path of a lake table ``zone/name`` (zones: raw, work, curated, state, audit)."""
    return os.path.join(lake_dir(spark), zone, name)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the lake root for one run's staging data."""
    return os.path.join(lake_dir(spark), "scratch", f"{label}-{uuid.uuid4().hex}")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@contextmanager
def _lean(spark: SparkSession) -> Iterator[None]:
    """Let actions in this block send small batches to Python, and free their shuffle files as soon as they end."""
    before = {key: spark.conf.get(key) for key in (SHUFFLE_CLEANUP_CONF, BATCH_ROWS_CONF)}
    rows = int(before[BATCH_ROWS_CONF])
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    spark.conf.set(BATCH_ROWS_CONF, str(min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    Nothing reads the shuffle files behind it afterwards, so they are removed at
    once; otherwise a job of many steps keeps those of all its steps.
    """
    checkpoint_dir(df.sparkSession)
    with _lean(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read again.

    Does what ``cut_lineage`` does for large results: the table is compressed,
    and later steps read only the columns that they need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with _lean(spark):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
