"""Structured Streaming versions of the RAW, PROCESSED and GOLD jobs.

Every stream reads its topics from the earliest offset, records progress in
a checkpoint under the store, and runs until caught up
(``trigger(availableNow=True)``), so it can be stopped and restarted at any
point. Replayed micro-batches never change a result:

* RAW ingest uses streaming deduplication on a SHA-256 of the body, whose
  state (one key per distinct body, no watermark) holds every body seen, and
  the file sink, which commits each batch exactly once;
* the window counts keep each batch's partial counts in a folder of its own,
  which a repeated batch replaces;
* the PROCESSED upsert and the GOLD pairs are merges whose result is the
  same however often a batch is applied; both tables are partitioned by a
  hash bucket of the name, and a batch rewrites only the buckets it touches,
  each of which readers see either before or after the write.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.records import decode_payload
from aerolake.operators.dedup import first_per_key, last_per_key
from aerolake.operators.radius_join import radius_join
from aerolake.operators.records import AIRPORT_TYPING, AIRSPACE_TYPING, OBSTACLE_TYPING, explode_records, type_records
from aerolake.plans.layers import airspace_points
from aerolake.session import checkpoint_dir
from aerolake.sources.buckets import read_buckets, replace_buckets
from aerolake.sources.store import Store
from aerolake.sources.topics import ENTITIES, TopicSource, stream_topic

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state on disk rather than in executor memory."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    ).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


# --- RAW ---------------------------------------------------------------------------------


def raw_stream_path(store: Store, entity: str) -> str:
    return store.path(f"stream/{entity}_raw")


def ingest_raw_stream(spark: SparkSession, source: TopicSource, store: Store, entity: str, max_files_per_trigger: int | None = None) -> None:
    """Append the distinct bodies of a topic not yet in its streaming RAW table, until caught up."""
    _use_rocksdb(spark)
    msgs = stream_topic(spark, source, entity, max_files_per_trigger)
    distinct = msgs.select(
        "topic", "partition", "offset", "value", F.sha2("value", 256).alias("body_key")
    ).dropDuplicates(["body_key"])
    out = distinct.select("topic", decode_payload("value").alias("json"), "partition", "offset")
    query = (
        out.writeStream.format("parquet")
        .option("checkpointLocation", store.path(f"_checkpoints/{entity}_raw"))
        .trigger(availableNow=True)
        .start(raw_stream_path(store, entity))
    )
    query.awaitTermination()


def read_raw_streams(spark: SparkSession, store: Store) -> DataFrame:
    """The three streaming RAW tables together, with their topic."""
    frames = [spark.read.parquet(raw_stream_path(store, e)) for e in ENTITIES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("topic", "json", "partition", "offset")


# --- window counts ----------------------------------------------------------------------------


def _window_state_path(store: Store) -> str:
    return store.path("stream/window_state")


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store what a batch adds to a table in a folder of its own, so that a repeated batch replaces its rows, whole or partly written."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def update_window_counts(store: Store, window: str = "6 minutes"):
    """A ``foreachBatch`` function adding a batch's partial counts per (topic, window, body)."""
    path = _window_state_path(store)

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(
            "topic", F.window("timestamp", window).alias("w"), F.sha2("value", 256).alias("body_key")
        ).agg(F.count(F.lit(1)).alias("n"))
        write_batch(part.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "body_key", "n"), path, batch_id)

    return apply


def stream_window_counts(spark: SparkSession, source: TopicSource, store: Store, max_files_per_trigger: int | None = None) -> None:
    """Count messages per topic and six-minute window as they stream in; nothing is dropped."""
    streams = [stream_topic(spark, source, e, max_files_per_trigger) for e in ENTITIES]
    msgs = streams[0]
    for s in streams[1:]:
        msgs = msgs.unionByName(s)
    query = (
        msgs.select("topic", "timestamp", "value")
        .writeStream.foreachBatch(update_window_counts(store))
        .option("checkpointLocation", store.path("_checkpoints/window_counts"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def window_counts(spark: SparkSession, store: Store) -> DataFrame:
    """Per topic and window: messages, distinct bodies (NULL not counted) and NULL bodies."""
    state = spark.read.parquet(_window_state_path(store))
    return state.groupBy("topic", "window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("n_messages"),
        F.count_distinct("body_key").alias("n_distinct_values"),
        F.sum(F.when(F.col("body_key").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_null_values"),
    )


# --- PROCESSED upsert and GOLD --------------------------------------------------------------

ORDER = ("partition", "offset", "pos")
AIRPORT_COLUMNS = ("name", "_id", "country", "type", "latitude", "longitude", "elevation_parsed")
OBSTACLE_COLUMNS = ("name", "_id", "country", "type", "latitude", "longitude", "lighted", "elevation_parsed", "height_parsed")
AIRSPACE_COLUMNS = (
    "name", "_id", "type", "icaoClass", "country", "lowerLimit_value", "lowerLimit_unit",
    "upperLimit_value", "upperLimit_unit", "geometry",
)
TYPING = {
    "airports": (AIRPORT_TYPING, AIRPORT_COLUMNS),
    "obstacles": (OBSTACLE_TYPING, OBSTACLE_COLUMNS),
    "airspaces": (AIRSPACE_TYPING, AIRSPACE_COLUMNS),
}


def processed_stream_path(store: Store, entity: str, scope: str = "upsert") -> str:
    """Folder of a streamed PROCESSED table; each stream (``scope``) keeps its own."""
    return store.path(f"stream/processed-{scope}/{entity}")


def batch_first_records(batch: DataFrame, entity: str) -> DataFrame:
    """Typed records of a batch of messages, first per name by (partition, offset, pos)."""
    typing, cols = TYPING[entity]
    msgs = batch.select("partition", "offset", decode_payload("value").alias("json"))
    recs = type_records(explode_records(msgs, "json", keep=("partition", "offset")), typing, keep=ORDER)
    return first_per_key(recs.select(*ORDER, *cols), ["name"], ORDER)


#: Hash buckets of a streamed PROCESSED table; a batch rewrites only the buckets it touches.
MERGE_BUCKETS = 64


def _bucket(col: str = "name") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(MERGE_BUCKETS)).cast("int")


def merge_first(spark: SparkSession, path: str, batch_rows: DataFrame, order=ORDER, keep: str = "first") -> DataFrame:
    """Merge rows into a stored table keeping one row per name; returns the rows that won.

    With ``keep="first"`` a row with a smaller ``order`` replaces the stored
    one, with ``keep="last"`` a larger one does; a name not yet stored is
    inserted and any other row changes nothing, so the result does not depend
    on how rows are split into batches or on their order, and a replayed
    batch changes nothing. The table is partitioned by a hash bucket of the
    name, and only the buckets holding names of this batch are read and
    rewritten (see :mod:`aerolake.sources.buckets`), so a batch costs in proportion
    to what it touches.
    """
    checkpoint_dir(spark)
    order = list(order)
    pick = first_per_key if keep == "first" else last_per_key
    rows = pick(batch_rows, ["name"], order).withColumn("_bucket", _bucket()).checkpoint()
    touched = [r["_bucket"] for r in rows.select("_bucket").distinct().collect()]
    stored = read_buckets(spark, path)
    if stored is not None:
        stored = stored.where(F.col("_bucket").isin(touched))
        merged = pick(stored.unionByName(rows), ["name"], order)
    else:
        merged = rows
    merged = merged.checkpoint()
    winners = merged.join(rows.select(*order), order, "left_semi")
    if stored is not None:
        # Rows that were already stored are not changes (a replayed batch).
        winners = winners.join(stored.select(*order), order, "left_anti")
    winners = winners.drop("_bucket").checkpoint()
    replace_buckets(merged, path)
    return winners


def read_processed_stream(spark: SparkSession, store: Store, entity: str, scope: str = "upsert") -> DataFrame | None:
    """A streamed PROCESSED table without its bucket and order columns; None before its first row."""
    rows = read_buckets(spark, processed_stream_path(store, entity, scope))
    return None if rows is None else rows.drop("_bucket", *ORDER)


def upsert_processed(store: Store, entity: str = "airports"):
    """A ``foreachBatch`` function merging a batch into the streaming PROCESSED table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_first(batch.sparkSession, processed_stream_path(store, entity), batch_first_records(batch, entity))

    return apply


def stream_processed(spark: SparkSession, source: TopicSource, store: Store, entity: str = "airports", max_files_per_trigger: int | None = None) -> None:
    """Keep a PROCESSED table current from its topic read as a stream."""
    query = (
        stream_topic(spark, source, entity, max_files_per_trigger)
        .writeStream.foreachBatch(upsert_processed(store, entity))
        .option("checkpointLocation", store.path(f"_checkpoints/{entity}_processed"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def gold_stream_path(store: Store, name: str = "airport_obstacles") -> str:
    return store.path(f"stream/gold/{name}")


def _obstacle_pairs(airports: DataFrame, obstacles: DataFrame) -> DataFrame:
    return radius_join(
        airports, obstacles, ("latitude", "longitude"), ("latitude", "longitude"), 5.0,
        [F.col("name").alias("airport_name"), "country"], [F.col("name").alias("obstacle_name"), "type"],
    )


def _airspace_pairs(airports: DataFrame, airspaces: DataFrame) -> DataFrame:
    return radius_join(
        airports, airspace_points(airspaces), ("latitude", "longitude"), ("vertex_lat", "vertex_lon"), 30.0,
        [F.col("name").alias("airport_name"), "country"], [F.col("name").alias("airspace_name"), "type"],
    )


#: GOLD tables kept by streams: the other entity, its name column and the pair function.
GOLD_STREAMS = {
    "airport_obstacles": ("obstacles", "obstacle_name", _obstacle_pairs),
    "airport_airspaces": ("airspaces", "airspace_name", _airspace_pairs),
}


def update_gold(store: Store, name: str = "airport_obstacles"):
    """A ``foreachBatch`` function for the union of airport and ``other`` messages.

    Each entity's PROCESSED table is merged first; then the pairs of every name
    in the batch are dropped from the GOLD table and recomputed from the stored rows
    of both sides. Names come from the batch, not from what the merge changed, so a batch
    repeated after a stop between the two writes still brings GOLD up to date.
    """
    other, other_name, pairs_of = GOLD_STREAMS[name]

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        named = {}
        for entity in ("airports", other):
            rows = batch_first_records(batch.where(F.col("topic") == ENTITIES[entity][0]), entity).checkpoint()
            named[entity] = rows.select(F.col("name").alias("_named"))
            merge_first(spark, processed_stream_path(store, entity, name), rows)
        airports = read_processed_stream(spark, store, "airports", name)
        others = read_processed_stream(spark, store, other, name)
        if airports is None or others is None:
            return
        gold_path = gold_stream_path(store, name)
        gold = read_buckets(spark, gold_path)
        if gold is None:
            _write_gold(pairs_of(airports, others).withColumn("_bucket", _bucket("airport_name")), range(MERGE_BUCKETS), gold_path)
            return
        changed = {
            entity: rows.join(named[entity], rows["name"].eqNullSafe(F.col("_named")), "left_semi")
            for entity, rows in (("airports", airports), (other, others))
        }
        new_pairs = pairs_of(changed["airports"], others).unionByName(pairs_of(airports, changed[other]))
        new_pairs = first_per_key(new_pairs, ["airport_name", other_name], ["distance_km"])
        new_pairs = new_pairs.withColumn("_bucket", _bucket("airport_name")).checkpoint()
        ca = changed["airports"].select(F.col("name").alias("_a"))
        co = changed[other].select(F.col("name").alias("_o"))
        gold = gold.where("_filled").drop("_filled")
        # Buckets to rewrite: those of changed airports, of airports paired with
        # a changed row of the other side (old pairs), and of the new pairs.
        old_of_other = gold.select("_bucket", other_name).join(co, F.col(other_name).eqNullSafe(F.col("_o")), "left_semi")
        touched_df = (
            ca.select(F.pmod(F.xxhash64("_a"), F.lit(MERGE_BUCKETS)).cast("int").alias("_bucket"))
            .unionByName(old_of_other.select("_bucket"))
            .unionByName(new_pairs.select("_bucket"))
            .distinct()
        )
        touched = [r["_bucket"] for r in touched_df.collect()]
        if not touched:
            return
        part = gold.where(F.col("_bucket").isin(touched))
        kept = part.join(ca, part["airport_name"].eqNullSafe(ca["_a"]), "left_anti")
        kept = kept.join(co, kept[other_name].eqNullSafe(co["_o"]), "left_anti")
        _write_gold(kept.unionByName(new_pairs), touched, gold_path)

    return apply


def _write_gold(pairs: DataFrame, buckets: Iterable[int], path: str) -> None:
    """Replace the given buckets. Each also gets a row that holds no pair (``_filled`` false), so
    that a bucket left without pairs is replaced too."""
    marks = pairs.sparkSession.createDataFrame([(b, False) for b in buckets], "_bucket int, _filled boolean")
    replace_buckets(pairs.withColumn("_filled", F.lit(True)).unionByName(marks, allowMissingColumns=True).checkpoint(), path)


def read_gold_stream(spark: SparkSession, store: Store, name: str = "airport_obstacles") -> DataFrame:
    """A streamed GOLD table without its bucket column."""
    return read_buckets(spark, gold_stream_path(store, name)).where("_filled").drop("_bucket", "_filled")


def stream_gold(spark: SparkSession, source: TopicSource, store: Store, name: str = "airport_obstacles", max_files_per_trigger: int | None = None) -> None:
    """Keep a GOLD pair table current as airport and ``other`` messages stream in."""
    other = GOLD_STREAMS[name][0]
    msgs = stream_topic(spark, source, "airports", max_files_per_trigger).unionByName(
        stream_topic(spark, source, other, max_files_per_trigger)
    )
    query = (
        msgs.writeStream.foreachBatch(update_gold(store, name))
        .option("checkpointLocation", store.path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
