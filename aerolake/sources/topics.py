"""Topic logs: bounded and streaming reads, and appends.

A topic is read either from Kafka or from a Parquet *message log* holding the
same columns a Kafka reader returns (``topic, partition, offset, timestamp,
timestampType, key, value``), one folder or file per topic. Which one is
used, and where it lives, is configuration (:class:`TopicSource`), never
code.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from aerolake.operators.sequence import number_in_key
from aerolake.session import table_exists

#: Columns of a topic as a Kafka reader returns them.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

#: Entities, their topic names and the message-log table of each.
ENTITIES = {
    "airports": ("feed.airports", "airport_messages"),
    "airspaces": ("feed.airspaces", "airspace_messages"),
    "obstacles": ("feed.obstacles", "obstacle_messages"),
}


@dataclass(frozen=True)
class TopicSource:
    """Where topics are read from.

    ``format`` is ``parquet`` (a message log under ``path``, one
    ``<table>.parquet`` per topic) or ``kafka`` (``options`` holds at least
    ``kafka.bootstrap.servers``).
    """

    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def from_conf(spark: SparkSession, default_path: str | None = None) -> "TopicSource":
        """Build from ``aerolake.source.*`` settings, defaulting to a Parquet log."""
        fmt = spark.conf.get("aerolake.source.format", "parquet")
        path = spark.conf.get("aerolake.source.path", None) or default_path
        opts = {}
        servers = spark.conf.get("aerolake.kafka.bootstrap.servers", None)
        if servers:
            opts["kafka.bootstrap.servers"] = servers
        return TopicSource(fmt, path, opts)

    def log_path(self, entity: str) -> str:
        return f"{self.path}/{ENTITIES[entity][1]}.parquet"


def read_topic(spark: SparkSession, source: TopicSource, entity: str) -> DataFrame:
    """Bounded read of one topic from its earliest offset."""
    topic = ENTITIES[entity][0]
    if source.format == "kafka":
        return (
            spark.read.format("kafka")
            .options(**source.options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(source.log_path(entity))


def stream_topic(spark: SparkSession, source: TopicSource, entity: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one topic from its earliest offset."""
    topic = ENTITIES[entity][0]
    if source.format == "kafka":
        return (
            spark.readStream.format("kafka")
            .options(**source.options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.log_path(entity)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        # A log kept as one file: stream its folder, filtered to that file.
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def append_messages(messages: DataFrame, source: TopicSource, entity: str) -> None:
    """Append ``topic, key, value`` rows to an entity's topic.

    On Kafka the broker assigns partitions and offsets. In a Parquet log the
    new rows get partition 0 and offsets after those already present, in the
    order of the ``order`` column when there is one.
    """
    topic = ENTITIES[entity][0]
    if source.format == "kafka":
        (
            messages.select(F.lit(topic).alias("topic"), "key", "value")
            .write.format("kafka")
            .options(**source.options)
            .save()
        )
        return
    spark = messages.sparkSession
    path = source.log_path(entity)
    start = spark.read.parquet(path).agg(F.max("offset")).first()[0] if table_exists(spark, path) else None
    start = -1 if start is None else start
    ordered = messages if "order" in messages.columns else messages.withColumn("order", F.monotonically_increasing_id())
    numbered = number_in_key(ordered, [], ["order"], "_n", kind="long")
    out = numbered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.lit(0).cast("int").alias("partition"),
        (F.lit(start) + F.col("_n")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(path)

