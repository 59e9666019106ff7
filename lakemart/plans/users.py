"""Jobs on the people in the user feed: erasing their data and auditing their access."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.operators.timeline import greatest_so_far, periods
from lakemart.plans import topics as feeds
from lakemart.plans.common import run_table_job
from lakemart.session import cut_lineage, scratch_path, table_path
from lakemart.state.audit import append_rows, now_utc
from lakemart.state.keyed import Change, KeyedTables

ACTIVE, DELETED = "ACTIVE", "DELETED"
#: Permission scope that lets a user sign for an organisation.
SIGN = "sign"
ERASURE_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_erased", T.LongType(), False),
        T.StructField("erased_at", T.TimestampType(), False),
    ]
)


def _last_erased(rows: DataFrame) -> DataFrame:
    return rows.groupBy("person").agg(F.max("erased_version").alias("erased_version"))


def erase_users(spark: SparkSession, root: str, log: str, clock: Callable[[], dt.datetime] = now_utc) -> dict[str, int]:
    """Erase every row of deleted users from all curated tables under ``root``; returns the rows erased per table.

    A user is deleted if the highest version says so.  The tables change together
    with a list of erased users, which later curation respects: it holds a digest of
    each id and the highest version erased, so that a user who signs up again with a
    higher version is taken in.  Only buckets with deleted users are rewritten, and
    no file keeps their rows.  The log gets numbers only.
    """
    f = feeds.feed("users")
    tables = KeyedTables(spark, root)
    tables.empty_retired()  # in case an earlier run stopped before it had done so
    names = [name for name in tables.names() if name != feeds.ERASED]
    newest = tables.read(f.root).groupBy(f.person).agg(F.max(F.struct("version", "status")).alias("_last"))
    gone = cut_lineage(newest.where((F.col("_last.status") == DELETED) & F.col(f.person).isNotNull()).select(f.person, "_last.version"))
    before = {name: sum(b.n_rows for b in tables.buckets(name)) for name in names}
    if not gone.isEmpty():
        people = gone.select(feeds.person_digest(F.col(f.person)).alias("person"), F.col("version").alias("erased_version"))
        changes = {name: tables.removal(name, gone.select(f.person)) for name in names}
        tables.merge(changes | {feeds.ERASED: Change(people, ["person"], _last_erased)}, erase=True)
    erased = {name: before[name] - sum(b.n_rows for b in tables.buckets(name)) for name in names}
    append_rows(spark, [(name, n, clock()) for name, n in erased.items()], ERASURE_LOG, log)
    return erased


def erase_deleted_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the user feed, erase its deleted users and return the users table that is left."""
    raw, schema_versions = feeds.raw_feeds(spark, source_dir)
    root = scratch_path(spark, "curated-users")
    tables = feeds.curate_feed(spark, "users", raw, schema_versions, root, clock=lambda: feeds.RUN_CLOCK)
    erase_users(spark, root, table_path(spark, "audit", "erasures"), clock=lambda: feeds.RUN_CLOCK)
    return feeds.curated_table(tables, "users").drop("loaded_at")


def status_periods(records: DataFrame) -> DataFrame:
    """``(userId, status, valid_from, valid_to)``: periods in which a user's status stayed the same.

    At any moment the highest version received so far counts, ties by the latest
    message, so a late message of a lower version changes nothing."""
    flat = records.select("rec.userId", *feeds.ORDER, F.struct("rec.version", *feeds.ORDER, "rec.status").alias("record"))
    # of messages at one moment only the greatest can count
    flat = flat.groupBy("userId", "timestamp").agg(F.max("record").alias("record"))
    seen = greatest_so_far(flat, "userId", "timestamp", F.col("record"), "current", dt.timedelta(days=1))
    return periods(seen.select("userId", "timestamp", F.col("current.status").alias("status")), "userId", "timestamp", "status")


def user_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each user was active, suspended or deleted, for access audits."""
    raw, schema_versions = feeds.raw_feeds(spark, source_dir)
    return status_periods(feeds.decoded_feed(raw, schema_versions, feeds.feed("users")))


def access_register(users: DataFrame, organisations: DataFrame) -> DataFrame:
    """One row per organisation and active user who may act for it now, with roles and scopes.

    Both inputs hold feed records.  Only a user's current record counts, so rights
    that older versions held are gone."""
    active = feeds.current_records(users, "userId").where(F.col("rec.status") == ACTIVE)
    held = active.select("userId", F.explode("rec.affiliations").alias("a")).select("userId", "a.orgId", "a.role.label", "a.permissions.scope")
    merged = held.groupBy("orgId", "userId").agg(
        F.array_sort(F.collect_set("label")).alias("roles"),
        # a user's affiliations with one organisation are few
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("scope")))).alias("scopes"),
    )
    names = feeds.current_records(organisations, "orgId").select("orgId", F.col("rec.name").alias("org_name"))
    return merged.join(names, "orgId", "left").select(
        "orgId", "userId", "org_name", F.array_join("roles", ",").alias("roles"), F.array_join("scopes", ",").alias("scopes"),
        F.array_contains("scopes", SIGN).alias("can_sign"),
    )


def organisation_access_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who may act for which organisation today; overwrites the register table."""

    def build() -> DataFrame:
        raw, schema_versions = feeds.raw_feeds(spark, source_dir)
        return access_register(*(feeds.decoded_feed(raw, schema_versions, feeds.feed(name)) for name in ("users", "organisations")))

    return run_table_job(spark, "organisation_access_register", "organisation_access", build)
