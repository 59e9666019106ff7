"""Generic relational operators used by every mart.

The top-1-per-key operator is written as a ``min`` over a struct of sort keys
rather than a ``row_number`` window: a hash aggregate combines map-side, so a
key that holds a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.session import cut_lineage

_NUMERIC = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


@dataclass(frozen=True)
class Order:
    """One sort key: column name, direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def _sortable(df: DataFrame, o: Order) -> list[Column]:
    """Columns whose ascending order equals the requested order of ``o``."""
    c = F.col(o.column)
    null_key = c.isNull() if o.nulls_last else c.isNotNull()
    if not o.descending:
        return [null_key, c]
    dtype = df.schema[o.column].dataType
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        value = -F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        value = -F.unix_date(c)
    elif isinstance(dtype, T.BooleanType):
        value = -c.cast("int")
    elif isinstance(dtype, _NUMERIC):
        value = -c
    else:
        raise TypeError(f"descending order on {dtype} is not supported by top1_per_key")
    return [null_key, value]


def top1_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    Ties beyond ``order`` are broken by the remaining columns in column order,
    so the result is deterministic.  The columns and their order are kept.
    """
    cols = df.columns
    keys = list(keys)
    ordered = [o.column for o in order]
    ranked = [*order, *(Order(c) for c in cols if c not in keys and c not in ordered)]
    sort_parts = [part for o in ranked for part in _sortable(df, o)]
    # an ascending sort key holds the column's own value; only others need a copy of it
    place = {o.column: f"_s{2 * i + 1}" for i, o in enumerate(ranked) if not o.descending}
    fields = [p.alias(f"_s{i}") for i, p in enumerate(sort_parts)]
    fields += [F.col(c).alias(f"_v_{c}") for c in cols if c not in keys and c not in place]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{place.get(c, f'_v_{c}')}").alias(c) for c in cols])


def _sort_columns(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> list[Column]:
    """Keys, then ``order``, then every other column: a total order."""
    cols: list[Column] = [F.col(k).asc_nulls_last() for k in keys]
    for o in order:
        c = F.col(o.column)
        if o.descending:
            cols.append(c.desc_nulls_last() if o.nulls_last else c.desc_nulls_first())
        else:
            cols.append(c.asc_nulls_last() if o.nulls_last else c.asc_nulls_first())
    used = set(keys) | {o.column for o in order}
    cols += [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
    return cols


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Order], name: str = "rank") -> DataFrame:
    """Number the rows of each key group under ``order`` (1 = first), ties broken
    by every other column.  Use :func:`top1_per_key` when only rank 1 is needed.

    A hot key is never numbered in one task: rows are range-partitioned on the
    total order, so a large group spans several partitions; each partition
    numbers its slice of a group, and the slice's offset is the number of the
    group's rows in earlier partitions (from a small per-partition count table).
    """
    keys = list(keys)
    sort_cols = _sort_columns(df, keys, order)
    # stored once: both uses below must see the same partition numbers
    ranged = cut_lineage(df.repartitionByRange(*sort_cols).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*sort_cols[len(keys):]))
    )
    counts = ranged.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    cond = [local["_pid"] == offsets["_pid"]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    joined = local.join(offsets, cond, "left")
    return joined.select(
        *[local[c] for c in df.columns], (local["_local"] + offsets["_offset"]).alias(name)
    )


def _comparable(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Map columns are not comparable in set operations; compare their sorted entries."""
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            out = out.withColumn(f.name, F.array_sort(F.map_entries(F.col(f.name))))
    return out, df.columns


def table_diff(
    left: DataFrame,
    right: DataFrame,
    left_name: str = "left_only",
    right_name: str = "right_only",
) -> DataFrame:
    """Bag difference both ways.

    Every distinct row of either side gives a ``side`` row with
    ``copies`` = how many more times it occurs on that side.  Computed with
    one grouped count over the tagged union, NULLs comparing equal to NULLs.
    """
    left, cols = _comparable(left)
    right, _ = _comparable(right.select(*cols))
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
    diff = counts.where(F.col("_nl") != F.col("_nr"))
    return diff.select(
        F.when(F.col("_nl") > F.col("_nr"), F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        *cols,
        F.abs(F.col("_nl") - F.col("_nr")).cast("bigint").alias("copies"),
    )


def rows_missing_from(batch: DataFrame, target: DataFrame | None, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows of ``batch`` that ``target`` lacks, compared without ``ignore`` columns.

    A left anti join on every compared column, NULL-safe.  Used to append only
    new rows to a curated table.
    """
    if target is None:
        return batch
    if any(isinstance(f.dataType, T.MapType) for f in batch.schema.fields):
        raise TypeError("rows_missing_from does not accept map columns; flatten them first")
    cols = [c for c in batch.columns if c not in set(ignore)]
    b, _ = _comparable(batch)
    t, _ = _comparable(target.select(*cols))
    cond = [b[c].eqNullSafe(t[c]) for c in cols]
    kept = b.join(t.distinct(), on=cond, how="left_anti")
    return kept.select(*batch.columns)


def _fits(have: T.DataType, want: T.DataType) -> bool:
    """Whether every value of one type has a value of the other."""
    whole = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if have == want or isinstance(have, T.NullType):
        return True
    if have in whole:
        return (want in whole and whole.index(have) < whole.index(want)) or (want == T.DoubleType() and have != whole[-1])
    return (have, want) == (T.FloatType(), T.DoubleType())


def union_aligned(target: DataFrame, *others: DataFrame) -> DataFrame:
    """All rows together in the layout of ``target``, columns matched by name.

    Columns that another frame lacks are NULL there, and columns that ``target``
    lacks are left out.  A column whose type doesn't fit without loss is an error."""
    for other in others:
        unfit = [f.name for f in target.schema if f.name in other.columns and not _fits(other.schema[f.name].dataType, f.dataType)]
        if unfit:
            raise TypeError(f"columns do not fit the target's types: {', '.join(unfit)}")
        own = [(F.col(f"`{f.name}`") if f.name in other.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.schema]
        target = target.unionByName(other.select(*own))
    return target


def conform_schema(df: DataFrame, schema: T.StructType, sources: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """``df`` with exactly the columns and types of ``schema``.

    ``sources`` lists other names under which a column may arrive; the first one
    present is taken.  A column that is missing altogether, or a value that does
    not fit its type, is NULL.
    """
    columns = []
    for field in schema.fields:
        names = [field.name, *(sources or {}).get(field.name, ())]
        found = next((F.col(f"`{name}`") for name in names if name in df.columns), F.lit(None))
        columns.append(found.try_cast(field.dataType).alias(field.name))
    return df.select(*columns)
