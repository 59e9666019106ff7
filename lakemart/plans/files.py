"""File and table jobs: staging exports, ORC tables, history backfills,
partition overwrite and topic publishing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.operators import web
from lakemart.plans.common import observed, run_table_job
from lakemart.session import read_input, scratch_path, table_path
from lakemart.sinks import files as file_sinks
from lakemart.sinks.tables import table_exists, write_partitions_by_name, write_table
from lakemart.sources import files as file_sources

MAX_MESSAGE_BYTES = 10_000_000


def delimited_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the recipients table as control-A text and read the lines back."""
    path = table_path(spark, "staging", "mail_recipients")
    file_sinks.write_staging(read_input(spark, source_dir, "mail_recipients"), path)
    return spark.read.option("encoding", "UTF-8").text(path).select(F.col("value").alias("line"))


def orc_table(spark: SparkSession, df: DataFrame, table: str, location: str) -> None:
    """(Re)create an external ORC table at ``location`` holding ``df``'s rows."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING ORC LOCATION '{location}'")
    view = f"_{table}_source"
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def orc_table_sql(spark: SparkSession, source_dir: str, region: str = "R07") -> DataFrame:
    """Departments as an external ORC table, then the rows of one region,
    selected with a bound parameter."""
    location = table_path(spark, "curated", "departments_orc")
    orc_table(spark, read_input(spark, source_dir, "departments"), "lake_departments_orc", location)
    return spark.sql("SELECT * FROM lake_departments_orc WHERE region_code = :region", args={"region": region})


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("visit_id", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("seconds_spent", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("visit_day", T.DateType()),
        T.StructField("event_kind", T.StringType()),
        T.StructField("service_name", T.StringType()),
        T.StructField("service_category", T.StringType()),
    ]
)


def service_history_backfill_from(spark: SparkSession, csv_path: str) -> DataFrame:
    """Publish a ';'-delimited file of past service usage as the history
    table (replacing the previous copy), columns aligned by name with the
    service usage mart."""
    hist = file_sources.load_typed(spark, csv_path, HISTORY_SCHEMA, sep=";", date_format="dd/MM/yyyy")
    return run_table_job(
        spark,
        "service_history_backfill",
        "service_usage_history",
        lambda: hist.select(*[f.name for f in HISTORY_SCHEMA.fields]),
    )


def clickstream_csv_load_from(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a comma-delimited clickstream export into a raw table of strings."""
    return run_table_job(
        spark, "clickstream_csv_load", "site_actions_csv", lambda: file_sources.load_strings(spark, csv_path), zone="raw"
    )


def typed_csv_load_from(spark: SparkSession, csv_path: str) -> DataFrame:
    """Type a French-locale account export: day-first dates, oui/non, epochs, decimal commas."""
    raw = file_sources.load_strings(spark, csv_path, sep=";", multi_line=False)
    C = file_sources.Cast
    spec = {
        "day": C("date", "dd/MM/yyyy"),
        "stamp": C("timestamp", "dd/MM/yyyy HH:mm:ss"),
        "epoch_s": C("epoch_seconds"),
        "epoch_ms": C("epoch_millis"),
        "active": C("yes_no"),
        "amount": C("decimal"),
    }
    return file_sources.cast_columns(raw, spec)


def partition_overwrite_batch(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace the partitions present in ``df`` at ``path`` (columns matched by
    name to the stored table) and return the table read back."""
    spark = df.sparkSession
    target_cols = spark.read.parquet(path).columns
    ordered = [c for c in target_cols if c not in partition_by] + list(partition_by)
    write_partitions_by_name(df, path, ordered, partition_by)
    return spark.read.parquet(path).select(*target_cols)


# ------------------------------------------------------------------ topic publishing
def topic_messages_of(df: DataFrame, topic: str) -> DataFrame:
    """Kafka-shaped rows (key NULL, value = UTF-8 JSON of all columns, NULLs kept)."""
    value = F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd", "timeZone": "UTC"},
    )
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_to_log(messages: DataFrame, log_path: str, max_bytes: int = MAX_MESSAGE_BYTES, batch: str | None = None) -> int:
    """Append messages to a file-backed topic log.  Partition is the writing
    task, and its offsets continue after the largest one in the log, so that no
    position is given twice.  One publisher may write to a log at a time.
    A message of ``max_bytes`` or more fails the write before it commits.

    Publishing a named ``batch`` again replaces its messages."""
    obs = Observation()
    spark = messages.sparkSession
    batch = f"batch-{batch or uuid.uuid4().hex}"
    last = None
    if table_exists(spark, log_path):
        last = spark.read.parquet(log_path).where(F.col("batch") != batch).agg(F.max("offset")).first()[0]
    next_offset = 0 if last is None else last + 1
    checked = F.when(
        F.length("value") >= max_bytes, F.raise_error(F.lit(f"message reached the {max_bytes}-byte limit"))
    ).otherwise(F.col("value"))
    rows = messages.select(
        "key",
        checked.alias("value"),
        F.spark_partition_id().alias("partition"),
        # the low 33 bits count the task's rows
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + next_offset).alias("offset"),
        "topic",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(batch).alias("batch"),
    ).observe(obs, F.count(F.lit(1)).alias("n"))
    write_table(rows, log_path, "overwrite_partitions", ["batch"], rebalance=False)
    return int(observed(obs, "n", messages, lambda d: d.count()))


def topic_publish(spark: SparkSession, source_dir: str, topic: str = "web-actions") -> DataFrame:
    """Publish the clean clickstream (one message per action) and read the log back."""
    clean = web.dedupe_actions(read_input(spark, source_dir, "site_actions"))
    log = scratch_path(spark, "topic-log")
    publish_to_log(topic_messages_of(clean, topic), log)
    return spark.read.parquet(log).select("topic", "key", F.decode("value", "UTF-8").alias("value"))
