"""Ingestion laws, range splits, partition overwrite, file round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakemart.plans import files, ingest
from lakemart.plans.common import fixed_clock
from lakemart.sinks.files import staging_lines, write_delimited
from lakemart.sinks.tables import write_table
from lakemart.sources.files import load_strings
from lakemart.sources.jdbc import CatalogSource, range_predicates
from lakemart.state.switched import SwitchedFolder
from lakemart.state.marks import MarkStore
from tests.helpers import bag

UTC = dt.timezone.utc


def _accounts(spark, n=40):
    base = dt.datetime(2025, 1, 1)
    rows = [(f"T{i:04d}", f"{i % 7:09d}", None, "A" if i % 3 else None, base + dt.timedelta(days=i)) for i in range(n)]
    return spark.createDataFrame(rows, "account_code string, siren string, siret string, account_state string, updated_at timestamp")


def _delta_entry(**kw):
    return ingest.ManifestEntry(
        "acc",
        source_table="accounts",
        ingest_type="delta",
        reference_column="updated_at",
        target_database="crm",
        target_table="accounts",
        history_table="accounts_history",
        write_mode="append",
        **kw,
    )


def test_chained_deltas_equal_one_load(spark, tmp_root):
    acc = _accounts(spark)
    clock = fixed_clock(dt.datetime(2025, 7, 1, tzinfo=UTC))
    # two chained deltas over a growing source
    early = CatalogSource({"accounts": acc.where(F.col("updated_at") < "2025-01-20")})
    ingest.ingest_manifest(spark, early, [_delta_entry()], tmp_root, clock=clock)
    full = CatalogSource({"accounts": acc})
    _, r2 = ingest.ingest_manifest(spark, full, [_delta_entry()], tmp_root, clock=clock)
    # a rerun after success reads nothing new
    _, r3 = ingest.ingest_manifest(spark, full, [_delta_entry()], tmp_root, clock=clock)
    assert r3[0].status == "empty"
    target = spark.read.parquet(f"{tmp_root}/crm/accounts").select(*acc.columns)
    assert bag(target.collect()) == bag(acc.collect())
    hist = spark.read.parquet(f"{tmp_root}/crm/accounts_history")
    assert hist.count() == acc.count()
    marks = MarkStore(spark, f"{tmp_root}/state").current()
    assert marks[("crm", "accounts", "updated_at")] == acc.agg(F.max("updated_at")).collect()[0][0]


def test_retry_of_a_batch_replaces_it(spark, tmp_root):
    acc = _accounts(spark)
    src = CatalogSource({"accounts": acc})
    marks = {}
    clock = fixed_clock(dt.datetime(2025, 7, 1, tzinfo=UTC))
    # the data write succeeds twice from the same mark (as after a crash before the mark write)
    ingest.ingest_entry(spark, src, _delta_entry(), tmp_root, marks, clock)
    ingest.ingest_entry(spark, src, _delta_entry(), tmp_root, marks, clock)
    assert spark.read.parquet(f"{tmp_root}/crm/accounts").count() == acc.count()


def test_empty_batch_keeps_target_even_in_overwrite(spark, tmp_root):
    acc = _accounts(spark)
    entry = ingest.ManifestEntry("a", source_table="accounts", target_table="acc", target_database="crm")
    ingest.ingest_manifest(spark, CatalogSource({"accounts": acc}), [entry], tmp_root)
    _, res = ingest.ingest_manifest(spark, CatalogSource({"accounts": acc.limit(0)}), [entry], tmp_root)
    assert res[0].status == "empty"
    assert spark.read.parquet(SwitchedFolder(spark, f"{tmp_root}/crm/acc").current()).count() == acc.count()


def test_a_failed_entry_does_not_stop_others(spark, tmp_root):
    acc = _accounts(spark)
    good = ingest.ManifestEntry("good", source_table="accounts", target_table="acc", target_database="crm")
    bad = ingest.ManifestEntry("bad", source_table="nope", target_table="nope", target_database="crm")
    with pytest.raises(ingest.IngestError, match="bad"):
        ingest.ingest_manifest(spark, CatalogSource({"accounts": acc}), [bad, good], tmp_root)
    audit = {r["entry"]: r for r in spark.read.parquet(f"{tmp_root}/audit/ingest_audit").collect()}
    assert audit["good"]["status"] == "ok" and audit["bad"]["status"] == "failed"
    assert audit["bad"]["row_count"] is None and audit["bad"]["error"]


@pytest.mark.parametrize("n", [1, 3, 8])
def test_range_splits_never_filter(spark, n):
    df = spark.range(0, 100).select(F.col("id").alias("k")).union(spark.createDataFrame([(None,)], "k long"))
    src = CatalogSource({"t": df})
    # explicit bounds narrower than the data: the outer ranges are open
    preds = range_predicates("k", 20, 60, n)
    assert src.read(spark, table="t", predicates=preds).count() == 101


def test_timestamp_ranges_cover_every_row(spark):
    acc = _accounts(spark)
    src = CatalogSource({"accounts": acc})
    lo, hi = src.bounds(spark, "updated_at", "accounts", None, None)
    preds = range_predicates("updated_at", lo, hi, 8, "timestamp", "spark")
    assert src.read(spark, table="accounts", predicates=preds).count() == acc.count()


def test_manifest_placeholders_and_bad_modes():
    text = '[{"name": "x", "ingest_type": "query", "query": "SELECT * FROM t WHERE c = \'{{city}}\'", "target_table": "x"}]'
    e = ingest.load_manifest(text, {"city": "Oakford"})[0]
    assert "Oakford" in e.query
    with pytest.raises(KeyError):
        ingest.load_manifest(text, {})
    with pytest.raises(ValueError):
        ingest.ManifestEntry("y", source_table="t", target_table="y", write_mode="merge")


def test_partition_overwrite_leaves_other_partitions(spark, tmp_root):
    rows = [(i, dt.date(2025, 1, 1 + i % 5)) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, day date")
    path = os.path.join(tmp_root, "t")
    write_table(df, path, "overwrite", ["day"])
    batch = spark.createDataFrame([(999, dt.date(2025, 1, 2)), (998, dt.date(2025, 1, 9))], "id long, day date")
    out = files.partition_overwrite_batch(batch.select("day", "id"), path, ["day"])
    got = {(r["id"], r["day"]) for r in out.collect()}
    expected = {(i, d) for i, d in rows if d != dt.date(2025, 1, 2)} | {(999, dt.date(2025, 1, 2)), (998, dt.date(2025, 1, 9))}
    assert got == expected
    with pytest.raises(ValueError):
        write_table(batch, path, "upsert", ["day"])


def test_csv_round_trip_keeps_quotes_blanks_and_nulls(spark, tmp_root):
    rows = [("a,b", '  say "hi"', None, "line1\nline2", ""), ("x", "y ", "z", None, " ")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string")
    path = os.path.join(tmp_root, "csv")
    write_delimited(df, path)
    back = {tuple(r) for r in load_strings(spark, path).collect()}
    assert back == {("a,b", 'say "hi"', None, "line1\nline2", None), ("x", "y ", "z", None, None)}


def test_staging_lines(spark):
    df = spark.createDataFrame([("a\x01b", None, "c\r\nd")], "x string, y string, z string")
    assert staging_lines(df).collect()[0]["line"] == "ab\x01\\N\x01cd"


def test_table_scans_and_optional_inputs(spark, tmp_root):
    from pyspark.sql import types as T

    from lakemart.sources.tables import optional_table_scan, table_scan

    df = spark.createDataFrame([(1, "a")], "id int, name string")
    df.createOrReplaceTempView("scan_probe")
    assert table_scan(spark, "scan_probe", ["name"]).columns == ["name"]
    path = os.path.join(tmp_root, "probe")
    df.write.parquet(path)
    assert optional_table_scan(spark, ["missing_table", path]).count() == 1
    schema = T.StructType([T.StructField("x", T.LongType())])
    empty = optional_table_scan(spark, ["missing_table", os.path.join(tmp_root, "nothing")], schema)
    assert empty.count() == 0 and empty.schema == schema
    assert optional_table_scan(spark, ["missing_table"]) is None


def test_star_keys_round_trip(spark):
    from lakemart.operators import star

    p = star.period_of("20251130")
    assert (p.key, p.year, p.month) == ("2025_11", "2025", "11")
    assert star.period_of("20250531").key == "2025_05"
    df = spark.createDataFrame([(f"{p.key}_012345678",)], "fact_key string")
    assert tuple(df.select(*star.split_key()).collect()[0]) == ("2025_11", "012345678")


def test_table_diff_counts_multiplicity_and_nulls(spark):
    from lakemart.operators.relational import table_diff

    left = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("c", 2)], "k string, v int")
    right = spark.createDataFrame([("a", None), ("b", 1), ("b", 1), ("d", 3)], "k string, v int")
    got = {tuple(r) for r in table_diff(left, right).collect()}
    assert got == {("left_only", "a", None, 1), ("left_only", "c", 2, 1), ("right_only", "b", 1, 1), ("right_only", "d", 3, 1)}
    assert table_diff(left, left).count() == 0


def test_french_locale_casts_never_fail(spark):
    from lakemart.sources.files import Cast, cast_columns

    rows = [("1 234,56", "oui", "31/12/2024", "1735689600", "1735689600123"), ("abc", "peut-être", "31/13/2024", "x", None)]
    df = spark.createDataFrame(rows, "amount string, active string, day string, s string, ms string")
    spec = {
        "amount": Cast("decimal"),
        "active": Cast("yes_no"),
        "day": Cast("date", "dd/MM/yyyy"),
        "s": Cast("epoch_seconds"),
        "ms": Cast("epoch_millis"),
    }
    good, bad = cast_columns(df, spec).collect()
    assert good["amount"] == 1234.56 and good["active"] is True and good["day"] == dt.date(2024, 12, 31)
    assert good["s"] == dt.datetime(2025, 1, 1, 0, 0) and good["ms"] == dt.datetime(2025, 1, 1, 0, 0, 0, 123000)
    assert all(bad[c] is None for c in ("amount", "active", "day", "s", "ms"))
