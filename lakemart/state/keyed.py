"""Keyed lake tables in buckets that split as they grow.

A row's bucket is given by the low bits of a hash of its key columns.  Buckets
differ in how many bits they use (extendible hashing): one that outgrows
``bucket_rows`` is split by further bits when a merge rewrites it anyway, and no
other bucket is touched.  So a batch reads and writes only the buckets that its
keys fall in, however large the table has become.

Every bucket is kept in two slots, as partitions of the table.  A merge writes the
slot that is not in use and then saves the layout, which names the partitions that
count.  All tables of one merge switch together in that step, and a merge that
stops before it has changed nothing.  One writer at a time.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.sinks.tables import write_table
from lakemart.state.switched import StateTable

BUCKET = "_bucket"
#: Marks the one empty row that every partition has, so that a merge replaces the partition even if nothing stays in it.
BLANK = "_blank"
#: Row count of a partition that no longer counts and still has to be emptied.
RETIRED = -1
LAYOUT = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("bits", T.LongType(), False),
        T.StructField("slot", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class Bucket:
    """The rows whose hash ends in the ``depth`` low bits ``bits``."""

    depth: int
    bits: int
    slot: str = "b"
    n_rows: int = 0

    @property
    def partition(self) -> str:
        return f"{self.depth}-{self.bits}-{self.slot}"

    def rewritten(self, n_rows: int, bucket_rows: int, deepest: int) -> list[Bucket]:
        """The bucket in its other slot, or parts of about ``bucket_rows`` rows at most."""
        more = min(math.ceil(math.log2(max(n_rows / bucket_rows, 1))), deepest - self.depth)
        if more <= 0:
            return [replace(self, slot="a" if self.slot == "b" else "b")]
        return [Bucket(self.depth + more, self.bits + (i << self.depth), "a") for i in range(1 << more)]


@dataclass(frozen=True)
class Change:
    """Rows to merge into a table.

    ``keys`` are the columns that place a row; they stay the same for the life of the
    table.  ``combine`` gets the stored and the new rows of the touched buckets and
    returns what stays, for example the newest row of each key.  It must not mix
    rows that differ in ``keys``."""

    rows: DataFrame
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]


class KeyedTables:
    """The keyed tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = 2_000_000, first_depth: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket_rows = bucket_rows
        self.first_depth = first_depth
        self._layout = StateTable(spark, os.path.join(self.root, "layout"), LAYOUT)
        self._known: tuple[int, dict[str, list[Bucket]]] = (0, {})

    def _buckets(self) -> dict[str, list[Bucket]]:
        version = self._layout.version
        if self._known[0] != version:  # read once per merge
            tables: dict[str, list[Bucket]] = {}
            for row in self._layout.rows():
                tables.setdefault(row["name"], []).append(Bucket(row["depth"], row["bits"], row["slot"], row["n_rows"]))
            self._known = (version, tables)
        return dict(self._known[1])

    def names(self) -> list[str]:
        return sorted(self._buckets())

    def buckets(self, name: str) -> list[Bucket]:
        """The buckets that count."""
        return [bucket for bucket in self._buckets().get(name, []) if bucket.n_rows != RETIRED]

    def _partitions(self, name: str, buckets: Sequence[Bucket]) -> DataFrame:
        table = self.spark.read.parquet(os.path.join(self.root, name))
        return table.where(F.col(BUCKET).isin([b.partition for b in buckets]) & ~F.col(BLANK)).drop(BUCKET, BLANK)

    def read(self, name: str) -> DataFrame | None:
        """The table as of the last merge, or None if nothing was ever merged into it."""
        buckets = self.buckets(name)
        return self._partitions(name, buckets) if buckets else None

    def _placed(self, rows: DataFrame, keys: Sequence[str], buckets: Sequence[Bucket]) -> DataFrame:
        """Rows with the partition that their key falls in."""
        depth = max(bucket.depth for bucket in buckets)
        places = [(b.bits + (i << b.depth), b.partition) for b in buckets for i in range(1 << (depth - b.depth))]
        directory = self.spark.createDataFrame(places, f"_place long, {BUCKET} string")
        return rows.withColumn("_place", F.pmod(F.xxhash64(*keys), F.lit(1 << depth))).join(directory, "_place").drop("_place")

    def _blanks(self, like: DataFrame, partitions: Sequence[str]) -> DataFrame:
        names = self.spark.createDataFrame([(name,) for name in partitions], f"{BUCKET} string")
        return names.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in like.schema.fields if f.name != BUCKET], BUCKET, F.lit(True).alias(BLANK))

    def publish(self, name: str, view: str) -> None:
        """Show the table as of the last merge in the catalog as ``view``, in one step."""
        columns = ", ".join(f"`{column}`" for column in self.read(name).columns)
        held = ", ".join(f"'{bucket.partition}'" for bucket in self.buckets(name))
        files = f"parquet.`{os.path.join(self.root, name)}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {files} WHERE {BUCKET} IN ({held}) AND NOT {BLANK}")

    def removal(self, name: str, keys: DataFrame) -> Change:
        """The change that removes all rows whose columns are among ``keys``, which has the table's placing columns."""
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.read(name).schema.fields if f.name not in keys.columns]
        return Change(keys.select(*keys.columns, *empty), keys.columns, lambda rows: rows.join(keys, keys.columns, "left_anti"))

    def merge(self, changes: Mapping[str, Change], erase: bool = False, at_once: int = 4) -> None:
        """Merge the changes of one or more tables; readers see all of them or none.

        The rows of a change are read twice, so store or persist them if they are
        dear to compute.  Replaced partitions stay readable until a later merge needs
        their place; with ``erase`` they are emptied at once."""
        layout = self._buckets()
        with ThreadPoolExecutor(at_once) as pool:
            merged = pool.map(lambda item: self._merged(*item, layout.get(item[0], []), erase), changes.items())
            layout |= dict(zip(changes, merged, strict=True))
        self._save(layout)
        if erase:
            self.empty_retired()

    def _save(self, layout: Mapping[str, Sequence[Bucket]]) -> None:
        self._layout.save([(name, b.depth, b.bits, b.slot, b.n_rows) for name, buckets in layout.items() for b in buckets])

    def _merged(self, name: str, change: Change, known: Sequence[Bucket], erase: bool) -> list[Bucket]:
        """Write the new partitions of one table; returns its new buckets."""
        live = [b for b in known if b.n_rows != RETIRED]
        old = live or [Bucket(self.first_depth, bits) for bits in range(1 << self.first_depth)]
        counted = self._placed(change.rows.select(*change.keys), change.keys, old).groupBy(BUCKET).count()
        coming = {row[BUCKET]: row["count"] for row in counted.collect()}
        touched = [b for b in old if b.partition in coming or not live]
        if not touched:
            return list(known)
        # a key that fills a bucket alone can't be divided, so the depth follows the table's size
        total = sum(b.n_rows for b in old) + sum(coming.values())
        deepest = max(self.first_depth, math.ceil(math.log2(max(total / self.bucket_rows, 1))) + 4)
        written = [new for b in touched for new in b.rewritten(b.n_rows + coming.get(b.partition, 0), self.bucket_rows, deepest)]
        rows = change.rows
        if live:
            stored = self._partitions(name, touched)
            rows = stored.unionByName(rows.select(*stored.columns))
        result = self._placed(change.combine(rows), change.keys, written).withColumn(BLANK, F.lit(False))
        names = {b.partition for b in written}
        emptied = [b.partition for b in known if b.n_rows == RETIRED and b.partition not in names]
        path = os.path.join(self.root, name)
        write_table(result.unionByName(self._blanks(result.drop(BLANK), [*names, *emptied])), path, "overwrite_partitions", [BUCKET])
        counts = self.spark.read.parquet(path).where(F.col(BUCKET).isin(list(names))).groupBy(BUCKET).count()
        held = {row[BUCKET]: row["count"] - 1 for row in counts.collect()}
        split = {(b.depth, b.bits) for b in written}
        retired = [replace(b, n_rows=RETIRED) for b in touched if live and (erase or (b.depth, b.bits) not in split)]
        return [b for b in live if b not in touched] + [replace(b, n_rows=held[b.partition]) for b in written] + retired

    def empty_retired(self) -> None:
        """Remove the rows of replaced partitions that a merge left to be emptied."""
        layout = self._buckets()
        for name, buckets in layout.items():
            names = [b.partition for b in buckets if b.n_rows == RETIRED]
            if names:
                path = os.path.join(self.root, name)
                write_table(self._blanks(self.spark.read.parquet(path).drop(BLANK), names), path, "overwrite_partitions", [BUCKET])
                layout[name] = [b for b in buckets if b.n_rows != RETIRED]
        self._save(layout)
