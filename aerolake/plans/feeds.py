"""Feed-level reports over the topic messages.

Wherever a report only needs each distinct body once (plus how often and
when it arrived), messages are first reduced to distinct bodies by a hash
aggregate with map-side combining, so bodies republished by every poll are
parsed once rather than once per message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import is_usable
from aerolake.functions.records import RECORD_KINDS, canonical_json, decode_payload, field, parse_json
from aerolake.operators.radius_join import radius_join
from aerolake.operators.records import explode_records, field_statistics
from aerolake.operators.sequence import max_before

#: Top-level fields each job reads, per topic entity.
USED_FIELDS = {
    "airports": ("name", "country", "lat", "lon", "elevation"),
    "airspaces": ("name", "type", "lowerLimit_value", "upperLimit_value", "geometry"),
    "obstacles": ("name", "type", "latitude", "longitude", "elevation", "height"),
}


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Messages of several topics in one frame (each keeps its ``topic`` column)."""
    frames = list(topics.values())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_bodies(messages: DataFrame, keys: Sequence[str] = ("topic",)) -> DataFrame:
    """One row per (keys, body bytes) with arrival statistics.

    Columns: keys, ``value``, ``json`` (decoded), ``first`` (struct of the
    earliest ``timestamp, partition, offset``), ``first_pos`` (struct of the
    smallest ``partition, offset``), ``last_ts`` and ``n_messages``.
    """
    agg = messages.groupBy(*keys, "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.min(F.struct("partition", "offset")).alias("first_pos"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    return agg.withColumn("json", decode_payload("value"))


# --- message checks ------------------------------------------------------------------


def rejection_reason(value) -> F.Column:
    """Why a message body is not a record or an array of records, NULL if it is."""
    v = F.col(value) if isinstance(value, str) else value
    text = decode_payload(v)
    parsed = parse_json(text)
    is_object = F.try_variant_get(parsed, "$", "map<string,variant>").isNotNull()
    elems = F.try_variant_get(parsed, "$", "array<variant>")
    has_object = F.exists(elems, lambda e: F.try_variant_get(e, "$", "map<string,variant>").isNotNull())
    return (
        F.when(v.isNull(), "null")
        .when(~F.is_valid_utf8(text), "encoding")
        .when(F.regexp_like(text, F.lit(r"^\s*$")), "empty")
        .when(parsed.isNull(), "not_json")
        .when(~(is_object | F.coalesce(has_object, F.lit(False))), "not_record")
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Every rejected message with its reason and size in bytes."""
    reason = rejection_reason("value")
    return messages.select(
        "topic", "partition", "offset", reason.alias("reason"), F.octet_length("value").alias("size")
    ).where(F.col("reason").isNotNull())


def partition_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, count, missing offsets and time range."""
    agg = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("offset").alias("_n_offsets"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("_n_offsets")
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "n_messages", missing.alias("n_missing"), "min_ts", "max_ts"
    )


#: Offsets per bucket when scanning a partition in order.
OFFSET_BUCKET = 1 << 16


def late_messages(messages: DataFrame, threshold_s: float = 300.0) -> DataFrame:
    """Messages whose producer time lags more than ``threshold_s`` behind earlier ones.

    ``high`` is the greatest timestamp among messages of the same topic and
    partition with a smaller offset. Partitions are scanned in offset buckets
    so one busy partition is not a single task.
    """
    m = messages.select("topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("_us"))
    scanned = max_before(m, ["topic", "partition"], F.floor(F.col("offset") / OFFSET_BUCKET), F.col("offset"), "_us", "_high")
    lateness = (F.col("_high") - F.col("_us")) / F.lit(1e6)
    return scanned.select("topic", "partition", "offset", "timestamp", lateness.alias("lateness_s")).where(
        F.col("lateness_s") > F.lit(threshold_s)
    )


def canonical_payload_dedup(messages: DataFrame) -> DataFrame:
    """Group messages by JSON meaning: first arrival, messages and distinct texts per group.

    Bodies that do not parse group by their exact bytes; NULL values form
    one group.
    """
    bodies = distinct_bodies(messages)
    canon = canonical_json(F.when(F.is_valid_utf8("json"), F.col("json")))
    keyed = bodies.withColumn("_canon", canon).withColumn("_raw", F.when(F.col("_canon").isNull(), F.col("value")))
    agg = keyed.groupBy("topic", "_canon", "_raw").agg(
        F.min("first_pos").alias("_first"),
        F.sum("n_messages").alias("n_messages"),
        F.count("value").alias("n_texts"),
    )
    return agg.select("topic", "_first.partition", "_first.offset", "n_messages", "n_texts")


# --- records ------------------------------------------------------------------------


def weighted_records(messages: DataFrame, value_type: str | None = None) -> DataFrame:
    """Records of every message, from distinct bodies, with ``n_messages`` as weight."""
    bodies = distinct_bodies(messages)
    kwargs = {"value_type": value_type} if value_type else {}
    return explode_records(bodies, "json", keep=("topic", "value", "n_messages", "first_pos"), **kwargs)


def name_conflicts(messages: DataFrame) -> DataFrame:
    """Names shared by records with two or more distinct ``_id`` values, per topic."""
    recs = weighted_records(messages)
    r = F.col("record")
    agg = recs.groupBy("topic", field(r, "name").alias("name")).agg(
        F.count_distinct(field(r, "_id")).alias("n_ids"),
        F.sum("n_messages").alias("n_records"),
        F.count_distinct(field(r, "country")).alias("n_countries"),
    )
    return agg.where(F.col("n_ids") >= 2)


def infer_feed_schema(raw_by_topic: DataFrame) -> DataFrame:
    """Per topic and top-level field: merged JSON type and fill counts over RAW records.

    ``raw_by_topic`` holds ``topic, json`` rows of the RAW tables.
    """
    recs = explode_records(raw_by_topic, "json", keep=("topic",), value_type=RECORD_KINDS)
    return field_statistics(recs, ["topic"]).select("topic", "field", "json_type", "n_records", "n_null")


def unknown_fields_report(raw_by_topic: DataFrame, entity_of_topic: Mapping[str, str]) -> DataFrame:
    """Per topic: top-level fields the jobs do not read, with record and body counts.

    ``raw_by_topic`` holds ``topic, json, partition, offset`` rows of the RAW tables.
    """
    recs = explode_records(raw_by_topic, "json", keep=("topic", "partition", "offset"))
    keys = recs.select("topic", "partition", "offset", F.explode(F.map_keys("record")).alias("field"))
    used = keys.sparkSession.createDataFrame(
        [(t, f) for t, e in entity_of_topic.items() for f in USED_FIELDS[e]], "topic string, field string"
    )
    unused = keys.join(F.broadcast(used), ["topic", "field"], "left_anti")
    return unused.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct(F.struct("partition", "offset")).alias("n_bodies"),
    )


def feed_quality_summary(messages: DataFrame, raw_by_topic: DataFrame, processed_counts: DataFrame) -> DataFrame:
    """One row per topic: volume, duplication, rejects and names through the layers.

    ``processed_counts`` holds ``topic, n_processed``.
    """
    msg = messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.count_if(rejection_reason("value").isNotNull()).alias("n_rejected"),
    )
    raw = raw_by_topic.groupBy("topic").agg(F.count(F.lit(1)).alias("n_raw"))
    recs = explode_records(raw_by_topic, "json", keep=("topic",))
    rec = recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(field(F.col("record"), "name").isNull()).alias("n_null_names")
    )
    out = msg.join(raw, "topic", "left").join(rec, "topic", "left").join(processed_counts, "topic", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "topic",
        "n_messages",
        "n_null_values",
        F.coalesce("n_raw", zero).alias("n_raw"),
        "n_rejected",
        F.coalesce("n_records", zero).alias("n_records"),
        F.coalesce("n_processed", zero).alias("n_processed"),
        F.coalesce("n_null_names", zero).alias("n_null_names"),
    )


# --- sketches ----------------------------------------------------------------------------


def approx_distinct_names(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic: HyperLogLog++ estimate of distinct non-NULL names, and exact record count.

    HLL sketches merge exactly, so the estimate does not depend on how the
    input is split.
    """
    recs = weighted_records(messages)
    return recs.groupBy("topic").agg(
        F.approx_count_distinct(field(F.col("record"), "name"), rsd).cast("double").alias("approx_names"),
        F.sum("n_messages").cast("bigint").alias("exact_records"),
    )


def approx_heavy_names(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Names carried by more than ``share`` of all records, with their counts.

    Counting per name is a hash aggregate with map-side combining, so a hot
    name costs one partial row per task; the counts it returns are exact.
    """
    recs = weighted_records(messages)
    per = recs.groupBy(field(F.col("record"), "name").alias("name")).agg(F.sum("n_messages").alias("n"))
    total = recs.agg(F.sum("n_messages")).first()[0] or 0
    return per.where(F.col("n") > F.lit(share * total)).select("name", F.col("n").cast("double").alias("approx_count"))


def approx_height_quantiles(obstacles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per obstacle type: exact count and approximate 50th, 90th and 99th height percentiles."""
    h = F.col("height_parsed.value")
    q = F.percentile_approx(h, [0.5, 0.9, 0.99], accuracy)
    return (
        obstacles.where(is_usable(h))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("type", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))
    )


def approx_pair_counts(airports: DataFrame, obstacles: DataFrame, radius_km: float = 5.0, fraction: float = 0.5, seed: int = 17) -> DataFrame:
    """Estimated airport/obstacle pairs per airport country from a sample of obstacles.

    Obstacles are kept with probability ``fraction`` by a hash of their
    content (the same rows whatever the partitioning), joined to every
    airport, and each pair found is counted ``1/fraction`` times.
    """
    keep = (F.abs(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`").cast("string") for c in ("name", "latitude", "longitude", "_id")])) % 1_000_000) < int(fraction * 1_000_000)
    sample = obstacles.where(keep)
    pairs = radius_join(airports, sample, ("latitude", "longitude"), ("latitude", "longitude"), radius_km, ["country"], [])
    return pairs.groupBy("country").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("est_pairs"))
