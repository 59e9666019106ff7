"""Avro decoding (round trip through an independent encoder written here),
nested normalisation edge cases and the consumer's commit protocol."""

from __future__ import annotations

import datetime as dt
import json
import struct

from pyspark.sql import functions as F
from lakemart.operators import nested, topics
from lakemart.plans import topics as topic_jobs
from lakemart.sources.topics import MESSAGE_SCHEMA

SCHEMA = {
    "type": "record",
    "name": "Thing",
    "fields": [
        {"name": "thingId", "type": "string"},
        {"name": "version", "type": "long"},
        {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["A", "B"]}},
        {"name": "at", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "on", "type": {"type": "int", "logicalType": "date"}},
        {"name": "note", "type": ["null", "string"], "default": None},
        {"name": "score", "type": "double"},
        {"name": "ok", "type": "boolean"},
        {
            "name": "parts",
            "type": {
                "type": "array",
                "items": {
                    "type": "record",
                    "name": "Part",
                    "fields": [
                        {"name": "partId", "type": "string"},
                        {"name": "tags", "type": {"type": "array", "items": {"type": "record", "name": "Tag", "fields": [{"name": "tagId", "type": "string"}]}}},
                    ],
                },
            },
        },
        {"name": "owner", "type": ["null", {"type": "record", "name": "Owner", "fields": [{"name": "thingId", "type": "string"}]}], "default": None},
    ],
}


def _long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _str(s: str) -> bytes:
    b = s.encode()
    return _long(len(b)) + b


def encode_thing(rec: dict) -> bytes:
    """A hand-written Avro encoder for SCHEMA (independent of the decoder)."""
    out = _str(rec["thingId"]) + _long(rec["version"]) + _long(["A", "B"].index(rec["kind"]))
    out += _long(rec["at"]) + _long(rec["on"])
    out += _long(0) if rec["note"] is None else _long(1) + _str(rec["note"])
    out += struct.pack("<d", rec["score"]) + bytes([1 if rec["ok"] else 0])
    parts = rec["parts"]
    if parts:
        out += _long(len(parts))
        for p in parts:
            out += _str(p["partId"])
            if p["tags"]:
                out += _long(len(p["tags"])) + b"".join(_str(t["tagId"]) for t in p["tags"])
            out += _long(0)
    out += _long(0)
    out += _long(0) if rec["owner"] is None else _long(1) + _str(rec["owner"]["thingId"])
    return out


def framed(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body


THING = {
    "thingId": "t1",
    "version": 2,
    "kind": "B",
    "at": 1735689600000,
    "on": 20089,
    "note": None,
    "score": 2.5,
    "ok": True,
    "parts": [{"partId": "p1", "tags": [{"tagId": "x"}, {"tagId": "y"}]}, {"partId": "p2", "tags": []}],
    "owner": {"thingId": "o1"},
}


def _log(spark, values):
    rows = [(None, v, 0, i, "things", dt.datetime(2025, 1, 1, 0, 0, i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_consumer_resumes_and_skips_seen_messages(spark, tmp_root):
    sv = spark.createDataFrame(
        [(7, "things-value", 1, json.dumps(SCHEMA))], "schema_id int, subject string, version int, schema_text string"
    )
    paths = topic_jobs.ConsumerPaths.under(tmp_root)
    first = _log(spark, [framed(7, encode_thing(THING))] * 3)
    b1 = topic_jobs.consume_to_raw(spark, first, sv, paths, ["things"])
    assert b1.count() == 3
    # a rerun on the same log reads nothing new and writes nothing
    assert topic_jobs.consume_to_raw(spark, first, sv, paths, ["things"]) is None
    more = _log(spark, [framed(7, encode_thing(THING))] * 5)
    b2 = topic_jobs.consume_to_raw(spark, more, sv, paths, ["things"])
    assert sorted(r["offset"] for r in b2.collect()) == [3, 4]
    assert spark.read.parquet(paths.raw).count() == 5
    state = {(r["topic"], r["partition"]): r["last_offset"] for r in topic_jobs.offset_store(spark, paths.offsets).rows()}
    assert state == {("things", 0): 4}


def test_starting_offsets_json():
    rows = [{"topic": "a", "partition": 0, "last_offset": 9}]
    assert json.loads(topics.starting_offsets_json(rows, ["a", "b"])) == {"a": {"0": 10}, "b": {"0": -2}}
    grown = topics.starting_offsets_json(rows, ["a"], {"a": 3})
    assert json.loads(grown) == {"a": {"0": 10, "1": -2, "2": -2}}
    assert topics.starting_offsets_json([], ["a"]) == "earliest"


def test_curation_rerun_appends_nothing(spark, small_dir, tmp_root):
    import os

    from lakemart.plans.common import fixed_clock
    from lakemart.session import read_input

    sv = read_input(spark, small_dir, "schema_versions")
    paths = topic_jobs.ConsumerPaths.under(os.path.join(tmp_root, "c"))
    topic_jobs.consume_to_raw(spark, read_input(spark, small_dir, "topic_messages"), sv, paths)
    raw = spark.read.parquet(paths.raw).drop("run")
    root = os.path.join(tmp_root, "curated")
    clock = fixed_clock(dt.datetime(2025, 7, 1))
    first = topic_jobs.curate_feed(spark, "users", raw, sv, root, clock)
    counts = {n: topic_jobs.curated_table(first, n).count() for n in first.names()}
    stamps = first.read("users").select("loaded_at").distinct().collect()
    topic_jobs.curate_feed(spark, "users", raw, sv, root, fixed_clock(dt.datetime(2025, 7, 2)))
    assert {n: topic_jobs.curated_table(first, n).count() for n in first.names()} == counts
    assert first.read("users").select("loaded_at").distinct().collect() == stamps
    assert set(first.names()) == {
        "users", "users_email", "users_affiliations", "users_affiliations_role",
        "users_affiliations_permissions", "users_telephones", "users_authentication",
    }
    import pytest

    with pytest.raises(topic_jobs.UnknownFeedError):
        topic_jobs.curate_feed(spark, "nobody", raw, sv, root, clock)


def test_long_dates_parse_or_give_null(spark):
    df = spark.createDataFrame(
        [("Monday, July 3, 2023",), ("Tuesday, March 4, 2025",), ("Someday, Smarch 40, 2025",), (None,), ("July 3 2023",)],
        "pretty string",
    )
    got = [r[0] for r in df.select(topics.parse_long_date(F.col("pretty"))).collect()]
    assert got == [dt.date(2023, 7, 3), dt.date(2025, 3, 4), None, None, None]
