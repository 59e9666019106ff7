"""Table writers: overwrite, append and dynamic partition overwrite.

Partition overwrite is done as a *path* write with the writer option
``partitionOverwriteMode=dynamic``: the option is local to the write, so no
session setting shared by concurrent jobs is changed, and columns are
matched by name (the batch is projected onto the target's columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = ("overwrite", "append", "overwrite_partitions")


def check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    return mode


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    rebalance: bool = True,
) -> None:
    """Write ``df`` at ``path`` in one of :data:`WRITE_MODES`.

    ``overwrite_partitions`` replaces only the partitions present in ``df``;
    it requires ``partition_by``.  Unknown modes raise ``ValueError``.
    ``rebalance=False`` skips the shuffle by partition values, for writes
    whose partition column is one constant batch id.
    """
    check_mode(mode)
    if partition_by and rebalance:
        # one shuffle by the partition values (AQE splits hot ones, merges
        # small ones), so each task writes few partition folders
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite_partitions":
        if not partition_by:
            raise ValueError("overwrite_partitions needs partition columns")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.save(path)


def write_partitions_by_name(df: DataFrame, path: str, target_columns: Sequence[str], partition_by: Sequence[str]) -> None:
    """Dynamic partition overwrite, matching the batch's columns to the target by name."""
    missing = [c for c in target_columns if c not in df.columns]
    if missing:
        raise ValueError(f"batch lacks target columns {missing}")
    write_table(df.select(*target_columns), path, "overwrite_partitions", partition_by)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (checked through Hadoop's file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def publish_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Expose the files at ``path`` as the external catalog table ``name``, with fresh statistics.

    A table of the same columns is pointed to its new files in one step, so users
    never miss it.  Otherwise, or if it has partitions, it is created anew; dropping
    an external table keeps its files."""
    new = spark.read.format(fmt).load(path).schema
    known = spark.catalog.tableExists(name)
    partitioned = known and any(column.isPartition for column in spark.catalog.listColumns(name))
    if known and not partitioned and [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in new]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
        if any(column.isPartition for column in spark.catalog.listColumns(name)):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
