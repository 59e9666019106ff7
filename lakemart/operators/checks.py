"""Input validation before a job: presence, row counts and emptiness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType()),
        T.StructField("is_empty", T.BooleanType()),
    ]
)


class SourceCheckError(RuntimeError):
    """A required input is missing or empty."""


def source_report(spark: SparkSession, inputs: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per input: its name, row count and whether it is empty.

    The counts of all present inputs are computed in one Spark job (a union
    of one-row aggregates); a missing input (None) has NULL count and flag.
    """
    parts = []
    for name, df in inputs.items():
        if df is None:
            parts.append(
                spark.createDataFrame([(name, None, None)], REPORT_SCHEMA)
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                    F.lit(name).alias("table_name"),
                    "row_count",
                    (F.col("row_count") == 0).alias("is_empty"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failed_inputs(report_rows: Sequence, required: Sequence[str]) -> list[str]:
    """Names of required inputs that are missing or empty in a collected report."""
    bad = []
    by_name = {r["table_name"]: r for r in report_rows}
    for name in required:
        r = by_name.get(name)
        if r is None or r["row_count"] is None or r["row_count"] == 0:
            bad.append(name)
    return bad
