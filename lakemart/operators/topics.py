"""Message-log operators over a Kafka-shaped frame.

A message log has the columns ``key binary, value binary, partition int,
offset bigint, topic string, timestamp timestamp, timestampType int`` - the
shape of Spark's Kafka source, so the same code runs on a live topic or on a
file-backed copy of one.  Redelivered messages (same topic, partition and
offset) count once.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.functions import avro

MESSAGE_KEY = ("topic", "partition", "offset")

OFFSET_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("last_offset", T.LongType(), False),
    ]
)

#: The offset state of a consumer: also the number of the run that read up to the offset.
CONSUMER_SCHEMA = T.StructType([*OFFSET_SCHEMA.fields, T.StructField("run", T.IntegerType(), False)])


def distinct_messages(messages: DataFrame, key: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """One row per message position (redeliveries are exact copies)."""
    return messages.dropDuplicates(list(key))


def of_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.where(F.col("topic").isin(list(topics)))


# ------------------------------------------------------------------ offsets
def offset_state(messages: DataFrame) -> DataFrame:
    """Largest offset per (topic, partition)."""
    last = messages.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))
    return last.select(F.col("topic").cast("string"), F.col("partition").cast("int"), F.col("last_offset").cast("bigint"))


def with_next_offset(state: DataFrame) -> DataFrame:
    return state.withColumn("next_offset", (F.col("last_offset") + 1).cast("bigint"))


def after_offsets(messages: DataFrame, state: DataFrame | None) -> DataFrame:
    """Messages after the stored positions; partitions without state start at
    the earliest offset.  The state has one row per topic partition; the
    planner broadcasts it by its measured size."""
    if state is None:
        return messages
    s = state.select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), F.col("last_offset").alias("_last")
    )
    joined = messages.join(
        s, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p")), "left"
    )
    return joined.where(F.col("_last").isNull() | (F.col("offset") > F.col("_last"))).drop("_t", "_p", "_last")


def starting_offsets_json(
    state_rows: Sequence, topics: Sequence[str], partitions: Mapping[str, int] | None = None
) -> str:
    """``startingOffsets`` for the Kafka source: next offset per stored
    partition; with no state at all, 'earliest'.  ``partitions`` has each topic's
    number of partitions now: those without state are read from the earliest
    offset (-2).  Without it, a topic has at least partition 0."""
    by_topic: dict[str, dict[str, int]] = {}
    for r in state_rows:
        by_topic.setdefault(r["topic"], {})[str(r["partition"])] = int(r["last_offset"]) + 1
    if not by_topic:
        return "earliest"
    for t in topics:
        known = by_topic.setdefault(t, {})
        for p in range((partitions or {}).get(t, 0 if known else 1)):
            known.setdefault(str(p), -2)
    return json.dumps(by_topic, sort_keys=True)


# ------------------------------------------------------------------ decoding
def utf8_text(data: Column) -> Column:
    """Bytes as text; NULL if they are no valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def decode_messages(messages: DataFrame, schemas: Mapping[int, str], loaded_at) -> DataFrame:
    """Raw-table rows: envelope, key as text, decode status and JSON value."""
    decoded = messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        (F.col("key").isNotNull() & utf8_text(F.col("key")).isNull()).alias("_bad_key"),
        avro.decode_column(F.col("value"), schemas).alias("_d"),
    )
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "key_text",
        F.col("_d.schema_id").alias("schema_id"),
        F.when(F.col("_bad_key"), F.lit("undecodable")).otherwise(F.col("_d.status")).alias("status"),
        F.col("_d.value_json").alias("value_json"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    )


# ------------------------------------------------------------------ web-visit documents
def value_text(messages: DataFrame) -> Column:
    return utf8_text(F.col("value"))


def message_kind(text: Column) -> Column:
    """'invalid' unless a JSON object; then visit, goal, dimension or other by key."""
    keys = F.json_object_keys(text)
    return (
        F.when(keys.isNull(), F.lit("invalid"))
        .when(F.array_contains(keys, "idVisit"), F.lit("visit"))
        .when(F.array_contains(keys, "idgoal"), F.lit("goal"))
        .when(F.array_contains(keys, "idcustomdimension"), F.lit("dimension"))
        .otherwise(F.lit("other"))
    )


def route(messages: DataFrame) -> DataFrame:
    """(partition, offset, kind, site, value) for each message of a web-visits log."""
    text = value_text(messages)
    with_kind = messages.select("partition", "offset", "value", text.alias("_text")).withColumn("kind", message_kind(F.col("_text")))
    site = F.coalesce(
        F.get_json_object("_text", "$.idSite"),
        F.get_json_object("_text", "$.idsite"),
    )
    return with_kind.select(
        "partition",
        "offset",
        "kind",
        F.when(F.col("kind") != "invalid", site.try_cast("int")).alias("site"),
        "value",
    )


ACTION_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("pageTitle", T.StringType()),
        T.StructField("timeSpent", T.LongType()),
        T.StructField("goalName", T.StringType()),
        T.StructField("customDimensions", T.MapType(T.StringType(), T.StringType())),
    ]
)

VISIT_TYPE = T.StructType(
    [
        T.StructField("idSite", T.LongType()),
        T.StructField("idVisit", T.LongType()),
        T.StructField("visitorId", T.StringType()),
        T.StructField("visitorType", T.StringType()),
        T.StructField("referrerType", T.StringType()),
        T.StructField("serverDate", T.StringType()),
        T.StructField("serverDatePretty", T.StringType()),
        T.StructField("actions", T.LongType()),
        T.StructField("visitDuration", T.LongType()),
        T.StructField("actionDetails", T.ArrayType(ACTION_TYPE)),
    ]
)


def visit_documents(messages: DataFrame, visit_dimensions: Sequence[str] = ()) -> DataFrame:
    """Parsed visit documents (JSON objects with idVisit) of a web-visits log."""
    fields = list(VISIT_TYPE.fields) + [T.StructField(d, T.StringType()) for d in visit_dimensions]
    schema = T.StructType(fields)
    text = value_text(messages)
    parsed = messages.select(
        "partition", "offset", "timestamp", F.from_json(text, schema, {"mode": "PERMISSIVE"}).alias("v"), text.alias("_text")
    )
    is_object = F.coalesce(F.substring(F.ltrim(F.col("_text")), 1, 1) == "{", F.lit(False))
    return parsed.where(is_object & F.col("v.idVisit").isNotNull()).select("partition", "offset", "timestamp", "v.*")


def flatten_visits(
    visits: DataFrame,
    visit_dimensions: Mapping[str, str],
    action_dimensions: Mapping[str, str],
) -> DataFrame:
    """One row per action of each visit, with custom dimensions named.

    ``visit_dimensions`` maps a visit field (e.g. 'dimension1') to its name;
    ``action_dimensions`` maps a key of an action's customDimensions."""
    exploded = visits.select("*", F.posexplode("actionDetails").alias("_pos", "_a"))
    return exploded.select(
        F.col("idVisit").cast("bigint").alias("idVisit"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("idSite").cast("int").alias("idSite"),
        "visitorId",
        "visitorType",
        F.to_date("serverDate").alias("serverDate"),
        "referrerType",
        F.col("_a.type").alias("type"),
        F.col("_a.url").alias("url"),
        F.col("_a.pageTitle").alias("pageTitle"),
        F.col("_a.timeSpent").cast("int").alias("timeSpent"),
        F.col("_a.goalName").alias("goalName"),
        *[F.col(src).alias(name) for src, name in visit_dimensions.items()],
        *[F.col("_a.customDimensions")[src].alias(name) for src, name in action_dimensions.items()],
    )


def site_report(visits: DataFrame, segment: str, lead_goals: Sequence[str]) -> DataFrame:
    """Per site, day and segment: visits, visitors, returning visits, page views, leads and mean duration.

    Documents of one site and visit are the visit published again; the last message
    counts.  Actions are counted inside each document, so that no row per action is
    made and only counts are shuffled.  ``segment`` names the visit field that holds
    the segment; visits without one are a group of their own."""

    def count(condition) -> Column:
        return F.coalesce(F.size(F.filter("actionDetails", lambda a: F.coalesce(condition(a), F.lit(False)))), F.lit(0)).cast("bigint")

    views = count(lambda a: a["type"] == "action")
    leads = count(lambda a: (a["type"] == "goal") & a["goalName"].isin(list(lead_goals)))
    facts = ["serverDate", "visitorId", "visitorType", "visitDuration", F.col(segment).alias("segment")]
    last = F.max(F.struct("timestamp", "partition", "offset", *facts, views.alias("views"), leads.alias("leads")))
    each = visits.groupBy("idSite", "idVisit").agg(last.alias("v")).select(F.col("idSite").cast("int"), F.to_date("v.serverDate").alias("day"), "v.*")
    keys = ["idSite", "day", "segment"]
    # per visitor first, which makes the distinct count exact without expanding rows
    by_visitor = each.groupBy(*keys, "visitorId").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("visitorType") == "returning", 1)).alias("returning_visits"),
        F.sum("views").alias("page_views"),
        F.sum("leads").alias("leads"),
        F.sum("visitDuration").alias("duration"),
        F.count("visitDuration").alias("timed"),
    )
    return by_visitor.groupBy(*keys).agg(
        F.sum("visits").alias("visits"),
        F.count("visitorId").alias("visitors"),
        F.sum("returning_visits").alias("returning_visits"),
        F.sum("page_views").alias("page_views"),
        F.sum("leads").alias("leads"),
        F.try_divide(F.sum("duration"), F.sum("timed")).alias("avg_duration"),
    )


def parse_long_date(text: Column) -> Column:
    """'Monday, July 3, 2023' -> 2023-07-03; NULL when it does not parse."""
    no_weekday = F.regexp_replace(text, r"^[^,]*, ", "")
    return F.try_to_timestamp(no_weekday, F.lit("MMMM d, yyyy")).cast("date")


def site_cursor(visits: DataFrame) -> DataFrame:
    """Per site: the latest day with visits and the number of distinct visits
    that day (where the next page request for that day starts)."""
    per_day = visits.select(
        F.col("idSite").cast("int").alias("idSite"), F.to_date("serverDate").alias("day"), "idVisit"
    ).groupBy("idSite", "day").agg(F.count_distinct("idVisit").alias("n"))
    best = per_day.groupBy("idSite").agg(F.max(F.struct("day", "n")).alias("_b"))
    return best.select(
        "idSite", F.col("_b.day").alias("last_day"), F.col("_b.n").cast("bigint").alias("day_offset")
    )


def extraction_days(cursor: DataFrame, run_date: str) -> DataFrame:
    """Days each site still needs, from its cursor day to the day before the
    run date; the cursor day resumes at its offset, later days at 0."""
    last = F.date_sub(F.to_date(F.lit(run_date)), 1)
    todo = cursor.where(F.col("last_day") <= last)
    days = todo.select("idSite", "last_day", "day_offset", F.explode(F.sequence(F.col("last_day"), last)).alias("day"))
    return days.select(
        "idSite",
        "day",
        F.when(F.col("day") == F.col("last_day"), F.col("day_offset")).otherwise(F.lit(0)).cast("bigint").alias("start_offset"),
    )
