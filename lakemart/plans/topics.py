"""Topic jobs: consume feeds into a raw table, curate them, and read the
web-visit documents that the analytics producer publishes.

A consumer commits in this order: data (as the partition of its run, so a retry
replaces only its own messages), then side tables, then the offset state, which is
switched in one step.  A stop at any point is repaired by the retry: it sees the
same starting positions and writes the same run again.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import avro
from lakemart.operators import nested, topics
from lakemart.operators.relational import Order, top1_per_key
from lakemart.operators.web import DEFAULT_SITE
from lakemart.plans.api import CURSOR_SCHEMA
from lakemart.plans.common import observed, run_table_job, utc
from lakemart.session import read_input, scratch_path, table_path
from lakemart.sinks.tables import write_table
from lakemart.sources.topics import FrameLog, MessageLog
from lakemart.state.audit import now_utc
from lakemart.state.keyed import Change, KeyedTables
from lakemart.state.switched import StateTable

RUN_CLOCK = utc(2025, 7, 1)
ORDER = ("timestamp", "partition", "offset")


@dataclass(frozen=True)
class Feed:
    """A curated feed: its topic, registry subject, root table and followed fields.

    ``person`` is the record's field that names a person, whose rows may have to be erased."""

    name: str
    topic: str
    subject: str
    root: str
    suffixes: tuple[str, ...]
    person: str | None = None


FEEDS = {
    "users": Feed(
        "users",
        "user-feed",
        "user-feed-value",
        "users",
        ("affiliations", "email", "role", "permissions", "telephones", "authentication"),
        person="userId",
    ),
    "organisations": Feed("organisations", "org-feed", "org-feed-value", "organisation", ("addresses",)),
}
FEED_TOPICS = ("user-feed", "org-feed")


class UnknownFeedError(KeyError):
    pass


def feed(name: str) -> Feed:
    if name not in FEEDS:
        raise UnknownFeedError(f"unknown feed {name!r}; known feeds: {sorted(FEEDS)}")
    return FEEDS[name]


# ------------------------------------------------------------------ registry
def registry_snapshot(schema_versions: DataFrame) -> dict[int, str]:
    """schema id -> schema text.  A registry holds a handful of versions, so it
    is collected once and shipped with the decoding function."""
    return {int(r["schema_id"]): r["schema_text"] for r in schema_versions.select("schema_id", "schema_text").collect()}


def latest_schema(schema_versions: DataFrame, subject: str) -> dict:
    rows = schema_versions.where(F.col("subject") == subject).orderBy(F.col("version").desc()).limit(1).collect()
    if not rows:
        raise UnknownFeedError(f"no schema registered for subject {subject!r}")
    return json.loads(rows[0]["schema_text"])


# ------------------------------------------------------------------ consumers
RUN = "run"


def consume(
    spark: SparkSession,
    log: MessageLog,
    table: str,
    offsets: StateTable,
    shape: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], None] = lambda written: None,
) -> DataFrame | None:
    """Append every message that no earlier run read to ``table``, as ``shape`` returns it.

    Each known partition goes on after its stored offset, or at the earliest message
    left if that one has expired; a partition without a stored offset starts at its
    earliest message.  ``shape`` must keep topic, partition and offset.  ``finish``
    gets the rows as written and runs before the offsets are stored.  Returns these
    rows, or None if there was nothing new; then nothing is stored.
    """
    known = offsets.rows()
    state = offsets.read() if known else None
    run = 1 + max((row[RUN] for row in known), default=0)
    fresh = topics.after_offsets(topics.distinct_messages(log.read(spark, known)), state)
    obs = Observation()
    rows = shape(fresh).withColumn(RUN, F.lit(run))
    write_table(rows.observe(obs, F.count(F.lit(1)).alias("n")), table, "overwrite_partitions", [RUN], rebalance=False)
    if not observed(obs, "n", rows, lambda d: d.count()):
        return None
    written = spark.read.parquet(table).where(F.col(RUN) == run)
    finish(written)
    read = topics.offset_state(written).collect()
    moved = {(r["topic"], r["partition"]) for r in read}
    kept = [tuple(r) for r in known if (r["topic"], r["partition"]) not in moved]
    offsets.save([*kept, *((*r, run) for r in read)])
    return written.drop(RUN)


def offset_store(spark: SparkSession, path: str) -> StateTable:
    """The last offset read of each topic partition, and the run that read it."""
    return StateTable(spark, path, topics.CONSUMER_SCHEMA)


@dataclass(frozen=True)
class ConsumerPaths:
    raw: str
    quarantine: str
    offsets: str

    @staticmethod
    def under(root: str) -> ConsumerPaths:
        return ConsumerPaths(
            os.path.join(root, "raw", "feed_messages"),
            os.path.join(root, "raw", "feed_messages_quarantine"),
            os.path.join(root, "state", "topic_offsets"),
        )


def consume_to_raw(
    spark: SparkSession,
    messages: DataFrame | MessageLog,
    schema_versions: DataFrame,
    paths: ConsumerPaths,
    topic_names: Sequence[str] = FEED_TOPICS,
    clock: Callable[[], dt.datetime] = now_utc,
) -> DataFrame | None:
    """Consume new messages of ``topic_names`` into the raw table; undecodable ones go to the quarantine as well.

    Returns the batch as written, or None when there was nothing new (then
    nothing is written).
    """
    log = FrameLog(topics.of_topics(messages, topic_names)) if isinstance(messages, DataFrame) else messages
    schemas = registry_snapshot(schema_versions)

    def quarantine(written: DataFrame) -> None:
        bad = written.where(F.col("status") == "undecodable")
        write_table(bad, paths.quarantine, "overwrite_partitions", [RUN], rebalance=False)

    store = offset_store(spark, paths.offsets)
    return consume(spark, log, paths.raw, store, lambda fresh: topics.decode_messages(fresh, schemas, clock()), quarantine)


def consume_positions(spark: SparkSession, log: MessageLog, root: str) -> DataFrame | None:
    """Append the position and time of every new message of all topics to a table under ``root``."""
    store = offset_store(spark, os.path.join(root, "offsets"))
    return consume(spark, log, os.path.join(root, "messages"), store, lambda fresh: fresh.select(*topics.MESSAGE_KEY, "timestamp"))


def consumed_positions(spark: SparkSession, root: str) -> DataFrame:
    """All messages read so far, with the number of the run that read each."""
    return spark.read.parquet(os.path.join(root, "messages")).select(*topics.MESSAGE_KEY, "timestamp", F.col(RUN).cast("int").alias(RUN))


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "topic_messages")


def topic_to_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consume both feed topics from the earliest offset into a new raw table."""
    paths = ConsumerPaths.under(scratch_path(spark, "topic-consumer"))
    batch = consume_to_raw(
        spark,
        _messages(spark, source_dir),
        read_input(spark, source_dir, "schema_versions"),
        paths,
        clock=lambda: RUN_CLOCK,
    )
    if batch is None:
        return topics.decode_messages(_messages(spark, source_dir).limit(0), {}, RUN_CLOCK)
    return batch


def topic_offset_checkpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the offset state after reading every message of the log."""
    state = StateTable(spark, table_path(spark, "state", "topic_offsets"), topics.OFFSET_SCHEMA)
    state.save(topics.offset_state(_messages(spark, source_dir)).collect())  # one row per topic partition
    return topics.with_next_offset(state.read())


# ------------------------------------------------------------------ curation
def decoded_feed(raw: DataFrame, schema_versions: DataFrame, f: Feed) -> DataFrame:
    """Parsed records of one feed's ok rows: order columns and a ``rec`` struct
    typed by the subject's latest schema (logical types converted).  Malformed
    JSON raises instead of passing silently."""
    schema = latest_schema(schema_versions, f.subject)
    parsed = raw.where((F.col("topic") == f.topic) & (F.col("status") == "ok")).select(
        *ORDER, F.from_json("value_json", avro.json_type(schema), {"mode": "FAILFAST"}).alias("_j")
    )
    return parsed.select(*ORDER, avro.convert_logical(F.col("_j"), schema).alias("rec"))


#: Users whose rows were erased, as digests, with the highest version that was.
ERASED = "erased"


def person_digest(person: Column) -> Column:
    return F.sha2(person.cast("string").cast("binary"), 256)


def without_erased(records: DataFrame, erased: DataFrame | None, f: Feed) -> DataFrame:
    """Records of people who weren't erased, or who came back with a higher version since."""
    if erased is None or f.person is None:
        return records
    gone = (person_digest(F.col(f"rec.{f.person}")) == F.col("person")) & (F.col("rec.version") <= F.col("erased_version"))
    return records.join(erased, gone, "left_anti")


def curated_changes(records: DataFrame, f: Feed, stamp: dt.datetime | None = None) -> dict[str, Change]:
    """What the records change in each table of a feed.

    A table has one row per key, that of the latest message, whatever run brought
    it.  A message that is read again keeps its first load stamp.  The rows of one
    root record lie in the same bucket of every table."""
    changes = {}
    for name, table in nested.normalize(records, "rec", f.root, f.suffixes, ORDER).items():
        key = nested.dedupe_key([c for c in table.columns if c not in ORDER])
        rows = table if stamp is None else table.withColumn("loaded_at", F.lit(stamp).cast("timestamp"))
        changes[name] = Change(rows, key[:1], lambda both, key=key: nested.latest_rows(both, ORDER, key))
    return changes


def curated_table(tables: KeyedTables, name: str) -> DataFrame:
    """A curated table as readers see it, without the columns that order its messages."""
    return tables.read(name).drop(*ORDER)


def curate_feed(
    spark: SparkSession,
    feed_name: str,
    raw: DataFrame,
    schema_versions: DataFrame,
    root: str,
    clock: Callable[[], dt.datetime] = now_utc,
) -> KeyedTables:
    """Merge the raw rows into every table of a feed under ``root``, all in one step."""
    f = feed(feed_name)
    tables = KeyedTables(spark, root)
    # parsed once and read by every table of the feed, then released
    records = without_erased(decoded_feed(raw, schema_versions, f), tables.read(ERASED), f).persist()
    try:
        tables.merge(curated_changes(records, f, clock()))
    finally:
        records.unpersist()
    return tables


def raw_feeds(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw table of both feeds, decoded once and stored (every curated
    table reads the stored rows instead of decoding again)."""
    sv = read_input(spark, source_dir, "schema_versions")
    paths = ConsumerPaths.under(scratch_path(spark, "feed-raw"))
    consume_to_raw(spark, _messages(spark, source_dir), sv, paths, clock=lambda: RUN_CLOCK)
    return spark.read.parquet(paths.raw).drop(RUN), sv


def _curated(spark: SparkSession, source_dir: str, feed_name: str) -> KeyedTables:
    raw, sv = raw_feeds(spark, source_dir)
    return curate_feed(spark, feed_name, raw, sv, scratch_path(spark, f"curated-{feed_name}"), clock=lambda: RUN_CLOCK)


def raw_to_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """User feed -> users and its six child tables; returns the users table."""
    return curated_table(_curated(spark, source_dir, "users"), "users")


def _curated_table(spark: SparkSession, source_dir: str, feed_name: str, table: str) -> DataFrame:
    """One deduplicated table of a feed, as the curation writes it (without its load stamp)."""
    raw, sv = raw_feeds(spark, source_dir)
    f = feed(feed_name)
    records = decoded_feed(raw, sv, f)
    tables = nested.normalize(records, "rec", f.root, f.suffixes, ORDER)
    return nested.latest_per_key(tables[table], ORDER)


def user_affiliations_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _curated_table(spark, source_dir, "users", "users_affiliations")


def user_affiliation_permissions_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _curated_table(spark, source_dir, "users", "users_affiliations_permissions")


def org_feed_to_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organisation feed -> organisation and organisation_addresses; returns the root."""
    return curated_table(_curated(spark, source_dir, "organisations"), "organisation").drop("loaded_at")


# ------------------------------------------------------------------ user state
STATE_ORDER = [Order("version", True), Order("timestamp", True), Order("partition", True), Order("offset", True)]


def current_records(records: DataFrame, key: str) -> DataFrame:
    """Per value of the record's field ``key``, the record of highest version (ties: latest message)."""
    flat = records.select(f"rec.{key}", F.col("rec.version").alias("version"), *ORDER, "rec")
    return top1_per_key(flat, [key], STATE_ORDER)


def user_states(records: DataFrame) -> DataFrame:
    return current_records(records, "userId")


def current_state_columns(states: DataFrame) -> DataFrame:
    return states.select(
        "userId",
        F.col("rec.version").alias("version"),
        F.col("rec.status").alias("status"),
        F.col("rec.updatedAt").alias("updatedAt"),
        F.col("rec.locale").alias("locale"),
        F.col("rec.email.address").alias("email"),
        F.size("rec.affiliations").cast("int").alias("n_affiliations"),
    )


def merge_user_state(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Upsert the batch into the current-state table: per user, the newer of the
    stored row and the batch's best row."""
    batch = user_states(records).select("userId", "version", *ORDER, "rec")
    tables = KeyedTables(spark, root)
    tables.merge({"user_state": Change(batch, ["userId"], lambda rows: top1_per_key(rows, ["userId"], STATE_ORDER))})
    return tables.read("user_state")


def user_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, sv = raw_feeds(spark, source_dir)
    records = decoded_feed(raw, sv, FEEDS["users"])
    return current_state_columns(merge_user_state(spark, records, scratch_path(spark, "user-state")))


def changes_between(records: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Users new or changed between the state before ``cutoff`` and now."""
    old = user_states(records.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp"))).select(
        "userId", F.col("version").alias("old_version"), F.col("rec").alias("old_rec")
    )
    new = user_states(records).select("userId", F.col("version").alias("new_version"), F.col("rec").alias("new_rec"))
    j = new.join(old, "userId", "left")
    change = F.when(F.col("old_rec").isNull(), F.lit("new")).when(~F.col("new_rec").eqNullSafe(F.col("old_rec")), F.lit("changed"))
    return j.select("userId", change.alias("change"), "old_version", "new_version").where(F.col("change").isNotNull())


def detect_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw, sv = raw_feeds(spark, source_dir)
    return changes_between(decoded_feed(raw, sv, FEEDS["users"]), utc(2025, 4, 1))


# ------------------------------------------------------------------ web-visit documents
VISIT_DIMENSIONS = {"dimension1": "segment", "dimension2": "region"}
ACTION_DIMENSIONS = {"dimension3": "content_type"}


def _web_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    msgs = topics.of_topics(_messages(spark, source_dir), ["web-visits"])
    return msgs.dropDuplicates(["partition", "offset"])


#: Table of each kind of web-visits message.
ROUTES = {"visit": "visits", "goal": "goals", "dimension": "dimensions", "other": "others", "invalid": "quarantine"}


def route_to_tables(messages: DataFrame, root: str) -> dict[str, str]:
    """Write one table per kind of message, and a quarantine of those that are no JSON object; returns kind -> path."""
    routed = topics.route(messages).select("partition", "offset", "kind", "site", "value").persist()
    paths = {kind: os.path.join(root, table) for kind, table in ROUTES.items()}
    try:
        for kind, path in paths.items():
            write_table(routed.where(F.col("kind") == kind).drop("kind"), path)
    finally:
        routed.unpersist()
    return paths


def route_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kind and site of each web-visits message, read from the table of its kind."""
    paths = route_to_tables(_web_visits(spark, source_dir), scratch_path(spark, "routed-visits"))
    parts = [spark.read.parquet(path).select("partition", "offset", F.lit(kind).alias("kind"), "site") for kind, path in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def flatten_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = topics.visit_documents(_web_visits(spark, source_dir), list(VISIT_DIMENSIONS))
    return topics.flatten_visits(visits, VISIT_DIMENSIONS, ACTION_DIMENSIONS)


def web_feed_site_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPIs per site and visitor segment from the published visits; overwrites the report table."""

    def build() -> DataFrame:
        log = topics.of_topics(_messages(spark, source_dir), ["web-visits"])
        return topics.site_report(topics.visit_documents(log, ["dimension1"]), "dimension1", DEFAULT_SITE.lead_goals)

    return run_table_job(spark, "web_feed_site_report", "web_feed_site_report", build)


def parse_long_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    visits = topics.visit_documents(_web_visits(spark, source_dir))
    return visits.select(
        F.col("idVisit").cast("bigint").alias("idVisit"),
        F.col("serverDatePretty").alias("pretty"),
        topics.parse_long_date(F.col("serverDatePretty")).alias("parsed"),
    )


def api_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-site extraction cursor from the published visits, stored in the state zone."""
    cursor = StateTable(spark, table_path(spark, "state", "api_cursor"), CURSOR_SCHEMA)
    cursor.save(topics.site_cursor(topics.visit_documents(_web_visits(spark, source_dir))).collect())  # one row per site
    return cursor.read()


def extraction_calendar(spark: SparkSession, source_dir: str, run_date: str = "2025-07-01") -> DataFrame:
    cursor = topics.site_cursor(topics.visit_documents(_web_visits(spark, source_dir)))
    return topics.extraction_days(cursor, run_date)
