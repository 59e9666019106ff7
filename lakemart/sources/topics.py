"""Readers of message logs: the Kafka source, or a file-backed log of the same shape."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from lakemart.operators.topics import starting_offsets_json

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def kafka_batch(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bounded read of topics from stored positions to their end.

    Partitions that the starting offsets name are assigned explicitly,
    otherwise topics are subscribed; expired offsets do not fail the read.
    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", "false")
    )
    if starting_offsets not in ("earliest", "latest"):
        # exactly the named partitions: new ones are among them, from the earliest offset
        parts = {topic: sorted(map(int, named)) for topic, named in json.loads(starting_offsets).items()}
        reader = reader.option("assign", json.dumps(parts))
    else:
        reader = reader.option("subscribe", ",".join(topics))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


class MessageLog(Protocol):
    """A message log that can be read from stored positions on."""

    def read(self, spark: SparkSession, known: Sequence[Row]) -> DataFrame:
        """Messages after the positions in ``known`` (topic, partition, last_offset); may hold earlier ones too."""


@dataclass(frozen=True)
class FrameLog:
    """A log in a table with the columns of :data:`MESSAGE_SCHEMA`, such as a file-backed copy of a topic."""

    messages: DataFrame

    def read(self, spark: SparkSession, known: Sequence[Row]) -> DataFrame:
        return self.messages


@dataclass(frozen=True)
class KafkaLog:
    """Topics of a broker.  ``partitions`` returns how many partitions each topic has now."""

    bootstrap_servers: str
    topics: Sequence[str]
    partitions: Callable[[], Mapping[str, int]]
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, known: Sequence[Row]) -> DataFrame:
        start = starting_offsets_json(known, self.topics, self.partitions())
        return kafka_batch(spark, self.bootstrap_servers, self.topics, start, self.options)
