"""File sinks: delimited staging text and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTROL_A = "\x01"
NULL_MARK = "\\N"


def staging_lines(df: DataFrame, sep: str = CONTROL_A, null_mark: str = NULL_MARK) -> DataFrame:
    """One ``line`` per row: the columns in order joined by ``sep``; NULL as
    ``null_mark``; inside strings the separator, CR and LF are removed."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            v = F.translate(c, f"{sep}\r\n", "")
        else:
            v = c.cast("string")
        parts.append(F.coalesce(v, F.lit(null_mark)))
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def write_staging(df: DataFrame, path: str, sep: str = CONTROL_A, null_mark: str = NULL_MARK) -> None:
    """Write staging text files (UTF-8, no header) at ``path``, replacing earlier ones."""
    staging_lines(df, sep, null_mark).write.mode("overwrite").option("encoding", "UTF-8").text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    date_format: str = "yyyy-MM-dd",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
    single_file: bool = False,
) -> None:
    """CSV with a header; NULL as an empty unquoted field, fields quoted when
    they hold the separator, a quote or a line break."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", date_format)
        .option("timestampFormat", timestamp_format)
        .option("encoding", "UTF-8")
        .csv(path)
    )
