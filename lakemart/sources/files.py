"""Delimited-file sources: raw string loads and typed loads of French-locale files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def holds_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field of a delimited file holds a line break.

    Then some line has an odd number of quotes, as quotes inside a field are doubled."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def load_strings(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8", multi_line: bool | None = None
) -> DataFrame:
    """A delimited file with a header, every column a string named as the header.

    Leading blanks of each value are removed and trailing blanks kept; empty
    fields, quoted or not, become NULL.  Quoted fields may hold the
    delimiter, quotes and line breaks.  A large file is split over several tasks
    unless a field holds a line break; ``multi_line`` says so, else the file is
    searched for one first.
    """
    multi_line = holds_line_breaks(spark, path) if multi_line is None else multi_line
    df = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("multiLine", str(multi_line).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .csv(path)
    )
    out = []
    for c in df.columns:
        v = F.ltrim(F.col(f"`{c}`"), F.lit(" \t"))
        out.append(F.nullif(v, F.lit("")).alias(c))
    return df.select(*out)


def load_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ";",
    date_format: str = "dd/MM/yyyy",
    timestamp_format: str = "dd/MM/yyyy HH:mm:ss",
    multi_line: bool | None = None,
) -> DataFrame:
    """A delimited file with a header read with a declared schema; empty fields are NULL.

    ``multi_line`` is that of :func:`load_strings`.
    """
    multi_line = holds_line_breaks(spark, path) if multi_line is None else multi_line
    return (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("multiLine", str(multi_line).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", date_format)
        .option("timestampFormat", timestamp_format)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )


# ------------------------------------------------------------------ column typing (French locale)
@dataclass(frozen=True)
class Cast:
    """How to type one string column.  ``kind`` is one of: string, date,
    timestamp, epoch_seconds, epoch_millis, yes_no, decimal, long."""

    kind: str
    fmt: str | None = None
    yes: tuple[str, ...] = ("oui",)
    no: tuple[str, ...] = ("non",)


#: Years 1 to 9999, as seconds since 1970.
_EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)


def typed_column(c: Column, spec: Cast) -> Column:
    """A typed version of string column ``c``; unparseable values are NULL."""
    k = spec.kind
    if k == "string":
        return c
    if k == "date":
        return F.try_to_timestamp(c, F.lit(spec.fmt or "dd/MM/yyyy")).cast("date")
    if k == "timestamp":
        return F.try_to_timestamp(c, F.lit(spec.fmt or "dd/MM/yyyy HH:mm:ss"))
    if k == "epoch_seconds":
        n = F.trim(c).try_cast("bigint")
        return F.when(n.between(*_EPOCH_SECONDS), F.timestamp_seconds(n))
    if k == "epoch_millis":
        n = F.trim(c).try_cast("bigint")
        return F.when(n.between(*[1000 * s for s in _EPOCH_SECONDS]), F.timestamp_millis(n))
    if k == "yes_no":
        low = F.lower(F.trim(c))
        return F.when(low.isin(list(spec.yes)), F.lit(True)).when(low.isin(list(spec.no)), F.lit(False))
    if k == "decimal":
        # spaced thousands (normal, no-break or narrow no-break spaces) and a decimal comma
        cleaned = F.regexp_replace(F.regexp_replace(c, "[   ]", ""), ",", ".")
        return cleaned.try_cast("double")
    if k == "long":
        return F.regexp_replace(c, "[   ]", "").try_cast("bigint")
    raise ValueError(f"unknown cast kind {k!r}")


def cast_columns(df: DataFrame, spec: Mapping[str, Cast]) -> DataFrame:
    """Type the listed columns of an all-string frame; others are kept."""
    return df.select(*[typed_column(F.col(c), spec[c]).alias(c) if c in spec else F.col(c) for c in df.columns])
