"""A streaming watch for entities that a feed stops publishing.

An entity's times are kept as the first and last one per period of ``SILENCE_HOURS``. Two times of one period are never
far enough apart to be a silence, so no other time of it matters, and late messages, replays and any split
into batches lead to the same periods. Each batch stores what it saw in a folder of its own, which a repeated
batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.records import decode_payload, record_variants
from aerolake.plans.reconcile import string_id
from aerolake.sources.store import Store
from aerolake.sources.topics import ENTITIES, TopicSource, stream_topic
from aerolake.streaming.jobs import write_batch

SILENCE_HOURS = 72
_SILENCE_US = SILENCE_HOURS * 3_600_000_000


def seen_periods(messages: DataFrame) -> DataFrame:
    """``(topic, _id, period, first, last)``: when each entity was published; rows without ``_id`` stand for all messages."""
    period = F.floor(F.unix_micros("timestamp") / _SILENCE_US)
    bodies = messages.groupBy("topic", "value", period.alias("period")).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    ids = F.transform(record_variants(decode_payload("value")), string_id)
    # The added NULL counts the body itself, whatever it holds.
    ids = F.array_append(F.filter(F.coalesce(ids, F.array().cast("array<string>")), lambda i: i.isNotNull()), F.lit(None).cast("string"))
    seen = bodies.select("topic", F.explode(ids).alias("_id"), "period", "first", "last")
    return seen.groupBy("topic", "_id", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def watch_entities(spark: SparkSession, source: TopicSource, store: Store, entity: str, max_files_per_trigger: int | None = None) -> None:
    """Note when the entities of a topic were published, until caught up; a later call goes on from there."""
    messages = stream_topic(spark, source, entity, max_files_per_trigger).select("topic", "timestamp", "value")
    path = store.path(f"stream/seen/entity={entity}")
    query = (
        messages.writeStream.foreachBatch(lambda batch, number: write_batch(seen_periods(batch), path, number))
        .option("checkpointLocation", store.path(f"_checkpoints/{entity}_seen"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def silences(seen: DataFrame) -> DataFrame:
    """``(topic, _id, silent_from, silent_until)``: times of over ``SILENCE_HOURS`` without a record; still silent if the end is NULL."""
    periods = seen.groupBy("topic", "_id", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest = periods.where(F.col("_id").isNull()).groupBy("topic").agg(F.max("last").alias("latest"))
    following = F.lead("first").over(Window.partitionBy("topic", "_id").orderBy("period"))
    gaps = periods.where(F.col("_id").isNotNull()).withColumn("next", following).join(latest, "topic")
    length = F.unix_micros(F.coalesce("next", "latest")) - F.unix_micros("last")
    return gaps.where(length > _SILENCE_US).select("topic", "_id", F.col("last").alias("silent_from"), F.col("next").alias("silent_until"))


def silent_entities(spark: SparkSession, source: TopicSource, store: Store, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the watch up to date with all topics and list every silence."""
    for entity in ENTITIES:
        watch_entities(spark, source, store, entity, max_files_per_trigger)
    return silences(spark.read.parquet(store.path("stream/seen")))
