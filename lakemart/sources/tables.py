"""Catalog and path table scans, including optional inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakemart.sinks.tables import table_exists


def table_scan(spark: SparkSession, name: str, columns: Sequence[str] = ()) -> DataFrame:
    """A catalog table (``database.table``), whole or only the named columns;
    the projection reaches the scan, so unread columns are never loaded."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def optional_table_scan(
    spark: SparkSession,
    candidates: Sequence[str],
    schema: T.StructType | None = None,
) -> DataFrame | None:
    """The first candidate that exists, as a catalog table name or a Parquet
    path.  With none, a typed empty frame of ``schema``, or None without one."""
    for name in candidates:
        if "/" in name:
            if table_exists(spark, name):
                return spark.read.parquet(name)
        elif spark.catalog.tableExists(name):
            return spark.table(name)
    return spark.createDataFrame([], schema) if schema is not None else None
