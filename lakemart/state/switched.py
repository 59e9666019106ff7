"""Folders and small state tables that are replaced in one step.

A switched folder has two slots.  Readers use the slot that was finished last; a
writer fills the other one and then adds one small file to a log, whose name
says which slot counts from now on.  A writer that stops halfway changes nothing
for readers, and the next one fills the same slot again.  One writer at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from lakemart.sinks.tables import table_exists, write_table

SLOTS = ("a", "b")


class SwitchedFolder:
    """One folder as readers see it, kept in two slots under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = os.path.join(self.path, "log")

    def _last(self) -> tuple[int, str | None]:
        """Number and slot of the last switch; 0 and None before the first."""
        if not table_exists(self.spark, self._log):
            return 0, None
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._log)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [name for name in (file.getPath().getName() for file in files) if name[:1].isdigit()]
        number, slot = max(names).split("-") if names else ("0", None)
        return int(number), slot

    def current(self) -> str | None:
        """The folder to read, or None if nothing was ever finished."""
        slot = self._last()[1]
        return os.path.join(self.path, slot) if slot else None

    @property
    def version(self) -> int:
        """How often the folder was replaced."""
        return self._last()[0]

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """The folder to write; readers get it when the block ends without an error.

        It may hold what a stopped or earlier run left, so write in overwrite mode."""
        number, slot = self._last()
        free = SLOTS[1] if slot == SLOTS[0] else SLOTS[0]
        yield os.path.join(self.path, free)
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self._log, f"{number + 1:012d}-{free}"))
        mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(mark, False).close()


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as the new content of the switched table at ``path``; returns the folder that holds it."""
    with SwitchedFolder(df.sparkSession, path).replacing() as folder:
        write_table(df, folder, "overwrite", partition_by, fmt)
    return folder


class StateTable:
    """A small table of positions, cursors or layouts that is always saved whole.

    A job that stops at any point leaves either the old rows or the new ones."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.schema = schema
        self._folder = SwitchedFolder(spark, path)

    def read(self) -> DataFrame:
        folder = self._folder.current()
        return self.spark.read.schema(self.schema).parquet(folder) if folder else self.spark.createDataFrame([], self.schema)

    @property
    def version(self) -> int:
        """How often the table was saved."""
        return self._folder.version

    def rows(self) -> list[Row]:
        return self.read().collect()

    def save(self, rows: Sequence) -> None:
        with self._folder.replacing() as folder:
            self.spark.createDataFrame(list(rows), self.schema).coalesce(1).write.mode("overwrite").parquet(folder)
