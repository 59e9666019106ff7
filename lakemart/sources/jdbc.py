"""Relational sources for ingestion: a JDBC database, or Spark's own catalog.

Both expose the same three calls, so the ingestion runner is written once:

* ``read(spark, table=..., query=..., predicates=..., fetchsize=...)`` - a
  relation; with ``predicates`` the read is split into one partition per
  predicate (Spark's ``jdbc(predicates=...)``);
* ``bounds(spark, column, base, where)`` - one min/max query at the source.

Range predicates cover every row: the first range is open below and also
takes NULLs, the last is open above, so explicit bounds split the read but
never filter it.  Timestamp and date columns are split the same way, with
literals in the source's dialect.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_literal(value, kind: str, dialect: str = "ansi") -> str:
    """A literal for a bound value of kind number, date or timestamp."""
    if kind == "number":
        return repr(int(value)) if float(value).is_integer() else repr(float(value))
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d")
    else:
        text = str(value)
    if dialect == "oracle":
        if kind == "date":
            return f"TO_DATE('{text[:10]}', 'YYYY-MM-DD')"
        return f"TO_TIMESTAMP('{text}', 'YYYY-MM-DD HH24:MI:SS.FF6')"
    if dialect == "sqlserver":
        return f"CAST('{text}' AS {'DATE' if kind == 'date' else 'DATETIME2'})"
    if dialect == "spark" and kind == "timestamp":
        return f"TIMESTAMP '{text} UTC'"  # else it would be read in the session's time zone
    return f"{'DATE' if kind == 'date' else 'TIMESTAMP'} '{text}'"


def _as_number(value, kind: str) -> float:
    """Bounds as numbers: plain numbers, or epoch seconds for dates and timestamps."""
    if kind == "number" or isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.timestamp()
    if isinstance(value, dt.date):
        return float(dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc).timestamp())
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=dt.timezone.utc).timestamp()


def _from_number(x: float, kind: str):
    if kind == "number":
        return int(x) if float(x).is_integer() else x
    t = dt.datetime.fromtimestamp(x, dt.timezone.utc).replace(tzinfo=None)
    return t.date() if kind == "date" else t


def range_predicates(
    column: str,
    lower,
    upper,
    num_partitions: int,
    kind: str = "number",
    dialect: str = "ansi",
) -> list[str]:
    """Predicates splitting ``column`` into ``num_partitions`` ranges between
    ``lower`` and ``upper``; together they select every row exactly once."""
    lo, hi = _as_number(lower, kind), _as_number(upper, kind)
    n = max(1, int(num_partitions))
    if n == 1 or hi <= lo:
        return ["1=1"]
    stride = (hi - lo) / n
    cuts = []
    for i in range(1, n):
        v = _from_number(lo + i * stride, kind)
        if kind == "number":
            v = int(lo + i * stride) if float(lower).is_integer() and float(upper).is_integer() else v
        cuts.append(sql_literal(v, kind, dialect))
    cuts = list(dict.fromkeys(cuts))
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {a} AND {column} < {b}")
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


@dataclass(frozen=True)
class JdbcSource:
    """A database reached through Spark's JDBC source."""

    url: str
    driver: str | None = None
    dialect: str = "ansi"
    properties: Mapping[str, str] = field(default_factory=dict)

    def _props(self, fetchsize: int | None) -> dict[str, str]:
        props = dict(self.properties)
        if self.driver:
            props["driver"] = self.driver
        if fetchsize:
            props["fetchsize"] = str(fetchsize)
        return props

    def read(
        self,
        spark: SparkSession,
        table: str | None = None,
        query: str | None = None,
        predicates: Sequence[str] | None = None,
        fetchsize: int | None = None,
    ) -> DataFrame:
        relation = table if table else f"({query}) src"
        props = self._props(fetchsize)
        if predicates:
            return spark.read.jdbc(self.url, relation, predicates=list(predicates), properties=props)
        return spark.read.jdbc(self.url, relation, properties=props)

    def bounds(self, spark: SparkSession, column: str, table: str | None, query: str | None, where: str | None):
        relation = table if table else f"({query}) src"
        cond = f" WHERE {where}" if where else ""
        q = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}{cond}"
        row = self.read(spark, query=q).collect()[0]
        return row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"]


@dataclass(frozen=True)
class CatalogSource:
    """Tables of the Spark session standing in as the source database: a
    query runs as Spark SQL over them (registered as temporary views)."""

    tables: Mapping[str, DataFrame]
    dialect: str = "spark"

    def _register(self) -> None:
        for name, df in self.tables.items():
            df.createOrReplaceTempView(name)

    def read(
        self,
        spark: SparkSession,
        table: str | None = None,
        query: str | None = None,
        predicates: Sequence[str] | None = None,
        fetchsize: int | None = None,
    ) -> DataFrame:
        self._register()
        if table:
            if table not in self.tables:
                raise LookupError(f"source table {table!r} does not exist")
            base = self.tables[table]
        else:
            base = spark.sql(query)
        if not predicates:
            return base
        parts = [base.where(F.expr(p)) for p in predicates]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def bounds(self, spark: SparkSession, column: str, table: str | None, query: str | None, where: str | None):
        base = self.read(spark, table=table, query=query)
        if where:
            base = base.where(F.expr(where))
        dtype = base.schema[column].dataType.typeName()
        c = F.col(column)
        if dtype in ("timestamp", "timestamp_ntz"):
            c = F.unix_micros(c.cast("timestamp")) / F.lit(1_000_000.0)
        elif dtype == "date":
            c = F.unix_date(c) * F.lit(86400.0)
        row = base.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).collect()[0]
        return row["lo"], row["hi"]
