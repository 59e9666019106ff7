"""Nested records -> flat relational tables.

At each level the fields that are neither structs nor arrays form a table
named ``parent_field``.  Fields whose name contains ``id`` (any case) are
handed down to every descendant table, ancestors first.  A nested field is
followed only when its name ends with one of the feed's suffixes.  A struct
child gives one row per parent (NULLs for a NULL struct); an array child
gives one row per element, and one row of NULLs for an empty or NULL array
(``explode_outer``).  Arrays of scalars give a child with a ``value``
column, maps a child with ``key`` and ``value``.  A handed-down id whose name
clashes with a child's own field is renamed ``<parent table>_<name>``.

Every table also carries the message-order columns passed in ``order``, so
that deduplication can keep the row of the latest message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.operators.relational import Order, top1_per_key

NODE = "_node"


def _is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, T.StructType | T.ArrayType | T.MapType)


def normalize(
    frame: DataFrame,
    record: str,
    root_name: str,
    suffixes: Sequence[str],
    order: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Split the struct column ``record`` of ``frame`` into flat tables."""
    start = frame.select(*order, F.col(record).alias(NODE))
    node_type = frame.schema[record].dataType
    tables: dict[str, DataFrame] = {}
    _level(start, node_type, root_name, None, [], list(order), [s.lower() for s in suffixes], tables)
    return tables


def _level(
    frame: DataFrame,
    node_type: T.DataType,
    name: str,
    parent: str | None,
    carried: list[str],
    order: list[str],
    suffixes: list[str],
    tables: dict[str, DataFrame],
) -> None:
    if not isinstance(node_type, T.StructType):
        # array of scalars or a map flattened by the caller
        if isinstance(node_type, T.MapType):
            tables[name] = frame.select(*carried, F.col(f"{NODE}.key").alias("key"), F.col(f"{NODE}.value").alias("value"), *order)
        else:
            tables[name] = frame.select(*carried, F.col(NODE).alias("value"), *order)
        return
    plain = [f for f in node_type.fields if not _is_nested(f.dataType)]
    own_names = {f.name for f in plain}
    renamed = []
    for c in carried:
        if c in own_names:
            new = f"{parent or name}_{c}"
            frame = frame.withColumnRenamed(c, new)
            renamed.append(new)
        else:
            renamed.append(c)
    carried = renamed
    tables[name] = frame.select(*carried, *[F.col(f"{NODE}.{f.name}").alias(f.name) for f in plain], *order)
    ids = [f.name for f in plain if "id" in f.name.lower()]
    child_carried = carried + ids
    base = frame.select(*carried, *[F.col(f"{NODE}.{i}").alias(i) for i in ids], *order, F.col(NODE))
    for f in node_type.fields:
        if not _is_nested(f.dataType) or not any(f.name.lower().endswith(s) for s in suffixes):
            continue
        child_name = f"{name}_{f.name}"
        src = F.col(f"{NODE}.{f.name}")
        if isinstance(f.dataType, T.StructType):
            child = base.select(*child_carried, *order, src.alias(NODE))
            _level(child, f.dataType, child_name, name, child_carried, order, suffixes, tables)
        elif isinstance(f.dataType, T.ArrayType):
            child = base.select(*child_carried, *order, F.explode_outer(src).alias(NODE))
            _level(child, f.dataType.elementType, child_name, name, child_carried, order, suffixes, tables)
        else:
            child = base.select(*child_carried, *order, F.explode_outer(src).alias("key", "value"))
            child = child.select(*child_carried, *order, F.struct("key", "value").alias(NODE))
            _level(child, f.dataType, child_name, name, child_carried, order, suffixes, tables)


def dedupe_key(columns: Sequence[str], explicit: Sequence[str] | None = None) -> list[str]:
    """Key of a curated table: explicit, else the columns ending in 'id' (any
    case) plus 'version'; with none, every column (whole-row comparison)."""
    if explicit:
        return list(explicit)
    keys = [c for c in columns if c.lower().endswith("id")]
    if keys and "version" in columns:
        keys.append("version")
    return keys or list(columns)


def latest_rows(table: DataFrame, order: Sequence[str], keys: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row of the latest message, keeping the order columns (so
    later batches can still be compared with it)."""
    data_cols = [c for c in table.columns if c not in set(order)]
    key = dedupe_key(data_cols, keys)
    return top1_per_key(table, key, [Order(c, descending=True) for c in order])


def latest_per_key(table: DataFrame, order: Sequence[str], keys: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row of the message that is last under ``order`` (all
    descending), without the order columns."""
    data_cols = [c for c in table.columns if c not in set(order)]
    key = dedupe_key(data_cols, keys)
    best = top1_per_key(table, key, [Order(c, descending=True) for c in order])
    return best.select(*data_cols)
