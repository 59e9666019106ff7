"""High-water marks of incremental loads.

A mark is ``(database, table, ref_col) -> last_value``: the largest value of
the reference column among rows already loaded; the next delta reads rows
strictly above it.  Marks are kept as an append-only history; the current
snapshot is derived from it (newest record per key).  Empty sets of marks
are never written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakemart.operators.relational import desc, top1_per_key
from lakemart.sinks.tables import table_exists

DEFAULT_MARK = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
KEY = ("database", "table", "ref_col")

MARK_SCHEMA = T.StructType(
    [
        T.StructField("database", T.StringType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("ref_col", T.StringType(), False),
        T.StructField("last_value", T.TimestampType()),
    ]
)
HISTORY_SCHEMA = T.StructType(list(MARK_SCHEMA.fields) + [T.StructField("recorded_at", T.TimestampType(), False)])


def snapshot(history: DataFrame) -> DataFrame:
    """Current marks: per key, the newest history record."""
    return top1_per_key(history, list(KEY), [desc("recorded_at"), desc("last_value")]).select(
        *[f.name for f in MARK_SCHEMA.fields]
    )


def upsert(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """New marks replace old ones by key; the others stay."""
    if old is None:
        return new
    keep = old.join(new.select(*KEY), list(KEY), "left_anti")
    return keep.unionByName(new.select(*keep.columns))


class MarkStore:
    """Marks stored as an append-only history plus a derived snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.history_path = f"{root.rstrip('/')}/mark_history"
        self.snapshot_path = f"{root.rstrip('/')}/marks"

    def history(self) -> DataFrame | None:
        if not table_exists(self.spark, self.history_path):
            return None
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)

    def current(self) -> dict[tuple[str, str, str], dt.datetime]:
        """Marks by key, collected (one row per ingested table)."""
        h = self.history()
        if h is None:
            return {}
        return {(r["database"], r["table"], r["ref_col"]): r["last_value"] for r in snapshot(h).collect()}

    def lookup(self, database: str, table: str, ref_col: str) -> dt.datetime:
        return self.current().get((database, table, ref_col), DEFAULT_MARK)

    def record(self, marks: Sequence[tuple[str, str, str, dt.datetime]], recorded_at: dt.datetime) -> None:
        """Append new marks to the history and rewrite the snapshot; no-op when empty."""
        rows = [(d, t, c, v, recorded_at) for d, t, c, v in marks if v is not None]
        if not rows:
            return
        batch = self.spark.createDataFrame(rows, HISTORY_SCHEMA)
        batch.coalesce(1).write.mode("append").parquet(self.history_path)
        snap_rows = snapshot(self.history()).collect()
        self.spark.createDataFrame(snap_rows, MARK_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.snapshot_path)

    def snapshot_table(self) -> DataFrame:
        return self.spark.read.schema(MARK_SCHEMA).parquet(self.snapshot_path)

