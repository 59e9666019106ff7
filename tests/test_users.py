"""Users' timelines against a step-by-step replay, and the erasure of deleted users."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lakemart.operators.timeline import greatest_so_far
from lakemart.plans import topics, users
from lakemart.session import read_input
from lakemart.state.keyed import KeyedTables

START = dt.datetime(2025, 1, 1)
RECORD = "timestamp timestamp, partition int, offset long, rec struct<userId: string, version: long, status: string>"


def _messages() -> list[tuple]:
    """Made-up messages: versions arrive late, repeat and share moments; one user has most of them."""
    r = random.Random(3)
    rows = []
    for i in range(600):
        user = "busy" if i % 2 else f"u{r.randrange(25)}"
        version = max(1, i // 10 + r.randrange(-20, 3))
        rows.append((START + dt.timedelta(hours=r.randrange(0, 900)), r.randrange(3), i, (user, version, r.choice(["ACTIVE", "ACTIVE", "SUSPENDED", "DELETED", None]))))
    return rows


def _replayed(rows: list[tuple]) -> set[tuple]:
    out = set()
    for user in {rec[0] for *_, rec in rows}:
        own = [(at, part, offset, rec) for at, part, offset, rec in rows if rec[0] == user]
        periods = []
        for moment in sorted({at for at, *_ in own}):
            status = max((rec[1], at, part, offset, rec[2] or "") for at, part, offset, rec in own if at <= moment)[-1] or None
            if not periods or periods[-1][0] != status:
                periods.append((status, moment))
        ends = [begin for _, begin in periods[1:]] + [None]
        out |= {(user, status, begin, end) for (status, begin), end in zip(periods, ends, strict=True)}
    return out


def test_status_periods_match_a_replay(spark):
    rows = _messages()
    found = users.status_periods(spark.createDataFrame(rows, RECORD).repartition(4)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _replayed(rows)


def test_greatest_so_far_is_the_same_for_any_slice_width(spark):
    r = random.Random(1)
    rows = [(r.choice(["a", "a", "b", None]), START + dt.timedelta(minutes=r.randrange(3000)), r.choice([None, r.randrange(1000)]), i) for i in range(400)]
    want = {i: max((v for k, t, v, _ in rows if k == key and t <= at and v is not None), default=None) for key, at, _, i in rows}
    frame = spark.createDataFrame(rows, "k string, at timestamp, v int, i int")
    for width in (dt.timedelta(minutes=7), dt.timedelta(days=90)):
        found = greatest_so_far(frame, "k", "at", F.col("v"), "most", width).collect()
        assert {row["i"]: row["most"] for row in found} == want and len(found) == len(rows)


class Stop(Exception):
    """Stands for a job that is killed."""


def test_deleted_users_are_erased_and_stay_away(spark, small_dir, tmp_root, monkeypatch):
    schemas = read_input(spark, small_dir, "schema_versions")
    paths = topics.ConsumerPaths.under(f"{tmp_root}/consumer")
    topics.consume_to_raw(spark, read_input(spark, small_dir, "topic_messages"), schemas, paths)
    # made up for the test: a quarter of the users end up deleted
    deletion = F.when(F.crc32("key_text") % 4 == 0, F.regexp_replace("value_json", '"status": ?"[A-Z]+"', '"status":"DELETED"'))
    raw = spark.read.parquet(paths.raw).drop("run").withColumn("value_json", F.coalesce(deletion, "value_json")).persist()
    root, log = f"{tmp_root}/curated", f"{tmp_root}/log"
    tables = topics.curate_feed(spark, "users", raw, schemas, root)
    names = tables.names()
    before = {name: tables.read(name).persist() for name in names}
    newest = before["users"].groupBy("userId").agg(F.max_by("status", "version").alias("status"))
    deleted = spark.createDataFrame(newest.where("status = 'DELETED'").select("userId").collect(), "userId string")
    assert 0 < deleted.count() < newest.count()
    want = {name: before[name].join(deleted, "userId", "left_anti").count() for name in names}
    sizes = {name: before[name].count() for name in names}

    # a run that stops before its files are emptied is finished by the next one
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTables, "empty_retired", lambda self: None)
        erased = users.erase_users(spark, root, log)
    assert erased == {name: sizes[name] - want[name] for name in names}
    assert users.erase_users(spark, root, log) == dict.fromkeys(names, 0)

    def check() -> None:
        for name in names:
            assert tables.read(name).count() == want[name]
            assert spark.read.parquet(f"{root}/{name}").join(deleted, "userId", "left_semi").count() == 0

    check()
    topics.curate_feed(spark, "users", raw, schemas, root)
    check()
    assert spark.read.parquet(log).columns == ["table_name", "rows_erased", "erased_at"]
    digests = {r["person"] for r in tables.read(topics.ERASED).collect()}
    assert len(digests) == deleted.count() and not digests & {r["userId"] for r in deleted.collect()}


def test_an_erased_user_who_comes_back_is_taken_in(spark):
    records = spark.createDataFrame([(START, 0, 1, ("a", 3, "DELETED")), (START, 0, 2, ("a", 4, "ACTIVE")), (START, 0, 3, ("b", 1, None))], RECORD)
    erased = spark.createDataFrame([("a", 3)], "id string, erased_version long").select(topics.person_digest(F.col("id")).alias("person"), "erased_version")
    left = topics.without_erased(records, erased, topics.feed("users")).select("offset").collect()
    assert sorted(r["offset"] for r in left) == [2, 3]


@pytest.mark.parametrize("write", ["finish", "save"])
def test_a_stopped_consumer_reads_every_message_once(spark, tmp_root, write):
    def log(*positions):
        rows = [(topic, part, offset, START) for topic, part, offsets in positions for offset in offsets]
        return topics.FrameLog(spark.createDataFrame(rows * 2, "topic string, partition int, offset long, timestamp timestamp"))

    shape = lambda fresh: fresh.select("topic", "partition", "offset")
    table, store = f"{tmp_root}/messages", topics.offset_store(spark, f"{tmp_root}/offsets")

    def stop(*_):
        raise Stop

    logs = [log(("t", 0, [3, 4, 9])), log(("t", 0, [4, 9, 10, 12]), ("t", 1, [0, 5]), ("u", 0, [7])), log(("t", 0, [20, 21]), ("t", 1, [5]))]
    for messages in logs:
        stopped = topics.offset_store(spark, f"{tmp_root}/offsets")
        if write == "save":
            stopped.save = stop
        with pytest.raises(Stop):
            topics.consume(spark, messages, table, stopped, shape, stop if write == "finish" else lambda written: None)
        topics.consume(spark, messages, table, store, shape)
    assert topics.consume(spark, logs[-1], table, store, shape) is None
    found = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert found == [
        ("t", 0, 3, 1), ("t", 0, 4, 1), ("t", 0, 9, 1), ("t", 0, 10, 2), ("t", 0, 12, 2), ("t", 0, 20, 3), ("t", 0, 21, 3),
        ("t", 1, 0, 2), ("t", 1, 5, 2), ("u", 0, 7, 2),
    ]


def test_each_kind_of_message_has_its_table(spark, tmp_root):
    values = [b'{"idVisit": 1, "idSite": 2}', b'{"idgoal": 1}', b'{"idcustomdimension": 1}', b"{}", b"[1]", b'{"cut', None]
    log = spark.createDataFrame([(0, i, value) for i, value in enumerate(values)], "partition int, offset long, value binary")
    paths = topics.route_to_tables(log, f"{tmp_root}/routed")
    found = {kind: sorted(r["offset"] for r in spark.read.parquet(path).collect()) for kind, path in paths.items()}
    assert found == {"visit": [0], "goal": [1], "dimension": [2], "other": [3], "invalid": [4, 5, 6]}
