"""Entity history: versions, change feed, type-2 periods and latest-record merges.

Records are compared as JSON values through their canonical text (sorted
keys, normalised numbers). Time order is (timestamp, partition, offset,
array position). Per-key ordered scans go through
:mod:`aerolake.operators.sequence`, which range-partitions on (key, time) so
that a name or id carrying a large share of the records is not a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.records import (
    canonical_variant,
    decode_payload,
    field,
    parse_measurement,
    record_variants,
    to_double,
)
from aerolake.operators.dedup import last_per_key
from aerolake.operators.records import AIRPORT_TYPING, explode_records, type_records
from aerolake.operators.sequence import number_in_key, previous_value
from aerolake.plans.feeds import distinct_bodies
from aerolake.session import checkpoint_dir
from aerolake.sources.buckets import read_buckets, replace_buckets

TIME_ORDER = ("timestamp", "partition", "offset", "pos")


def _string_id(v: Column) -> Column:
    """The record's ``_id`` when it is a JSON string, else NULL."""
    idv = F.try_variant_get(v, "$._id", "variant")
    return F.when(F.schema_of_variant(idv) == "STRING", F.try_variant_get(idv, "$", "string"))


def record_occurrences(messages: DataFrame) -> DataFrame:
    """Every record of every message with its canonical text, in time-order columns.

    Bodies are parsed once per distinct byte string and joined back to the
    messages carrying them. Columns: ``topic, timestamp, partition, offset,
    pos, canon, _id, name`` and ``body_key`` (SHA-256 of the body).
    """
    bodies = distinct_bodies(messages).select("topic", F.sha2("value", 256).alias("body_key"), "json")
    recs = bodies.select("topic", "body_key", F.posexplode(record_variants("json")).alias("pos", "v")).where(
        F.col("v").isNotNull()
    )
    recs = recs.select(
        "topic",
        "body_key",
        "pos",
        canonical_variant(F.col("v")).alias("canon"),
        _string_id(F.col("v")).alias("_id"),
        F.try_variant_get(F.col("v"), "$.name", "string").alias("name"),
    )
    # Messages meet their records on a digest of the body, not the body itself,
    # so the message side of the shuffle stays narrow.
    msgs = messages.select("topic", F.sha2("value", 256).alias("body_key"), "timestamp", "partition", "offset")
    return msgs.join(recs, ["topic", "body_key"])


def entity_versions(messages: DataFrame) -> DataFrame:
    """Per topic and ``_id``, each distinct version with first/last publication and count.

    Aggregates per distinct body first, so a body republished by many polls
    is one row before the records are grouped by version.
    """
    bodies = distinct_bodies(messages)
    recs = bodies.select(
        "topic", "first", "last_ts", "n_messages", F.posexplode(record_variants("json")).alias("pos", "v")
    ).where(F.col("v").isNotNull())
    recs = recs.select(
        "topic",
        "first",
        "last_ts",
        "n_messages",
        "pos",
        _string_id(F.col("v")).alias("_id"),
        canonical_variant(F.col("v")).alias("canon"),
        F.try_variant_get(F.col("v"), "$.name", "string").alias("name"),
    ).where(F.col("_id").isNotNull())
    first = F.struct(F.col("first.timestamp"), F.col("first.partition"), F.col("first.offset"), F.col("pos"))
    versions = recs.groupBy("topic", "_id", "canon").agg(
        F.min(first).alias("_first"),
        F.max("last_ts").alias("last_seen"),
        F.sum("n_messages").alias("n_records"),
        F.first("name").alias("name"),
    )
    numbered = number_in_key(versions, ["topic", "_id"], ["_first"], "version")
    return numbered.select(
        "topic",
        "_id",
        "version",
        "name",
        F.col("_first.timestamp").alias("first_seen"),
        "last_seen",
        "n_records",
    )


def poll_change_feed(messages: DataFrame, window: str = "6 minutes") -> DataFrame:
    """Per window and name: records that are new, or that changed from the name's previous one."""
    occ = record_occurrences(messages).where(F.col("name").isNotNull())
    seq = previous_value(occ, ["name"], list(TIME_ORDER), "canon", "prev")
    change = F.when(~F.col("has_prev"), "new").when(F.col("prev") != F.col("canon"), "changed")
    events = seq.select(F.window("timestamp", window).start.alias("window_start"), "name", change.alias("change")).where(
        F.col("change").isNotNull()
    )
    return events.groupBy("window_start", "name", "change").agg(F.count(F.lit(1)).alias("n_events"))


def history_periods(occurrences: DataFrame) -> DataFrame:
    """Type-2 periods from record occurrences (``_id``, time-order columns, ``canon``).

    A period starts at an id's first record and whenever a record differs
    from the one before it; ``valid_to`` is the next period's start and the
    last period is current. The typed columns come from the period's first
    record, as airports are typed in PROCESSED.
    """
    seq = previous_value(occurrences, ["_id"], list(TIME_ORDER), "canon", "prev")
    starts = seq.where(~F.col("has_prev") | (F.col("prev") != F.col("canon"))).drop("prev", "has_prev")
    nxt = previous_value(starts, ["_id"], list(TIME_ORDER), "timestamp", "valid_to", descending=True)
    periods = nxt.withColumn("is_current", ~F.col("has_valid_to"))
    rec = F.from_json(F.col("canon"), "map<string,string>")
    typed_cols = {
        "name": field(rec, "name"),
        "country": field(rec, "country"),
        "latitude": to_double(field(rec, "lat")),
        "longitude": to_double(field(rec, "lon")),
        "elevation_parsed": parse_measurement(field(rec, "elevation")),
    }
    return periods.select(
        "_id",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        "is_current",
        *[c.alias(n) for n, c in typed_cols.items()],
    )


def entity_history(messages: DataFrame) -> DataFrame:
    """Type-2 history of airports: one row per period of an unchanged record per ``_id``."""
    occ = record_occurrences(messages).where(F.col("_id").isNotNull())
    return history_periods(occ)


#: Hash buckets of the stored history; a merge rewrites only the buckets it touches.
HISTORY_BUCKETS = 64
OCCURRENCE_KEY = ("_id", "partition", "offset", "pos")


def merge_history(spark, observations_path: str, history_path: str, messages: DataFrame) -> DataFrame:
    """Merge the records of new messages into a stored type-2 history.

    Record occurrences are kept in an observation table beside the history,
    both partitioned by a hash bucket of ``_id``. A merge adds the new
    occurrences (a replayed message adds nothing), then recomputes the
    periods of the touched buckets only: new periods are inserted and the
    open period of a changed id is closed. Late records that fall between
    earlier ones split periods exactly as a full rebuild would. Returns the
    whole history as stored.
    """
    checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64("_id"), F.lit(HISTORY_BUCKETS)).cast("int")
    new = (
        record_occurrences(messages)
        .where(F.col("_id").isNotNull())
        .select("_id", *TIME_ORDER, "canon")
        .withColumn("_bucket", bucket)
        .checkpoint()
    )
    touched = [r["_bucket"] for r in new.select("_bucket").distinct().collect()]
    stored = read_buckets(spark, observations_path)
    both = new if stored is None else stored.where(F.col("_bucket").isin(touched)).unionByName(new)
    observations = both.dropDuplicates(list(OCCURRENCE_KEY)).checkpoint()
    periods = history_periods(observations.drop("_bucket")).withColumn("_bucket", bucket).checkpoint()
    replace_buckets(observations, observations_path)
    replace_buckets(periods, history_path)
    history = read_buckets(spark, history_path)
    return (periods if history is None else history).drop("_bucket")


def latest_records(messages: DataFrame) -> DataFrame:
    """Airport records of every message, typed like PROCESSED, with their time-order key."""
    msgs = messages.select("timestamp", "partition", "offset", decode_payload("value").alias("json"))
    recs = explode_records(msgs, "json", keep=("timestamp", "partition", "offset"))
    cols = ["name", "_id", "country", "type", "latitude", "longitude", "elevation_parsed"]
    typed_recs = type_records(recs, AIRPORT_TYPING, keep=TIME_ORDER)
    return typed_recs.select(*TIME_ORDER, *cols)


def merge_latest(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert by name keeping each name's latest record by time order.

    ``stored`` and ``batch`` carry the time-order columns. The result is the
    same whatever the split into batches and their order, and merging a batch
    twice changes nothing, since the kept row is the maximum of a total order.
    """
    both = batch if stored is None else stored.unionByName(batch)
    return last_per_key(both, ["name"], TIME_ORDER)

