"""State that is switched in one step: slots, small tables, keyed tables with buckets that split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.operators.relational import desc, top1_per_key
from lakemart.state import keyed
from lakemart.state.keyed import Change, KeyedTables
from lakemart.state.switched import StateTable, SwitchedFolder, replace_table

NUMBER = T.StructType([T.StructField("n", T.IntegerType())])


class Stop(Exception):
    """Stands for a job that is killed."""


def newest(rows):
    return top1_per_key(rows, ["k"], [desc("v")])


def batch(spark, start, end, version):
    return Change(spark.range(start, end).select(F.col("id").alias("k"), F.lit(version).alias("v")), ["k"], newest)


def test_a_stopped_writer_changes_nothing_for_readers(spark, tmp_root):
    state = StateTable(spark, f"{tmp_root}/state", NUMBER)
    assert state.rows() == []
    for n in (1, 2, 3):
        state.save([(n,)])
        with pytest.raises(Stop), SwitchedFolder(spark, f"{tmp_root}/state").replacing() as folder:
            spark.createDataFrame([(-1,)], NUMBER).write.mode("overwrite").parquet(folder)
            raise Stop
        assert [r["n"] for r in state.rows()] == [n]


def test_the_table_read_before_a_replacement_stays_readable(spark, tmp_root):
    first = spark.read.parquet(replace_table(spark.range(5), f"{tmp_root}/t"))
    second = spark.read.parquet(replace_table(spark.range(7), f"{tmp_root}/t"))
    assert (first.count(), second.count()) == (5, 7)


def test_buckets_split_and_every_key_stays_once(spark, tmp_root):
    tables = KeyedTables(spark, f"{tmp_root}/keyed", bucket_rows=100, first_depth=1)
    for version, (start, end) in enumerate([(0, 50), (30, 900), (0, 10), (880, 2000)]):
        before = {(b.depth, b.bits): b.slot for b in tables.buckets("t")}
        tables.merge({"t": batch(spark, start, end, version)})
        after = {(b.depth, b.bits): b.slot for b in tables.buckets("t")}
        if version == 2:  # ten keys leave most buckets as they are
            assert sum(before[key] == slot for key, slot in after.items() if key in before) >= len(before) - 10
    found = {r["k"]: r["v"] for r in tables.read("t").collect()}
    assert tables.read("t").count() == len(found) == 2000
    assert (found[0], found[20], found[40], found[879], found[880], found[1999]) == (2, 0, 1, 1, 3, 3)
    sizes = [b.n_rows for b in tables.buckets("t")]
    assert sum(sizes) == 2000 and len(sizes) >= 20 and max(sizes) <= 200


def test_a_stopped_merge_of_two_tables_changes_neither(spark, tmp_root, monkeypatch):
    tables = KeyedTables(spark, f"{tmp_root}/keyed", bucket_rows=40, first_depth=1)
    tables.merge({"a": batch(spark, 0, 60, 1), "b": batch(spark, 0, 60, 1)})

    def stop(*_):
        raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(keyed.StateTable, "save", stop)
        with pytest.raises(Stop):
            tables.merge({"a": batch(spark, 0, 300, 2), "b": batch(spark, 0, 300, 2)})
    for name in ("a", "b"):
        assert tables.read(name).agg(F.count("*"), F.max("v")).first() == (60, 1)
    tables.merge({"a": batch(spark, 50, 70, 3)})
    assert tables.read("a").groupBy("v").count().orderBy("v").collect() == [(1, 50), (3, 20)]


def test_erased_rows_leave_no_file(spark, tmp_root):
    tables = KeyedTables(spark, f"{tmp_root}/keyed", bucket_rows=40, first_depth=1)
    for version in (1, 2):
        tables.merge({"t": batch(spark, 0, 100, version)})
    gone = Change(spark.createDataFrame([(7, 3)], "k long, v int"), ["k"], lambda rows: rows.where("k != 7"))
    tables.merge({"t": gone}, erase=True)
    assert tables.read("t").count() == 99
    assert spark.read.parquet(f"{tmp_root}/keyed/t").where("k = 7").count() == 0


def test_tables_without_rows(spark, tmp_root):
    tables = KeyedTables(spark, f"{tmp_root}/keyed")
    assert tables.read("t") is None
    for _ in range(2):
        tables.merge({"t": batch(spark, 0, 0, 1)})
        assert tables.read("t").count() == 0 and tables.read("t").columns == ["k", "v"]
