"""Batch jobs that rebuild the stored layers.

Each layer is written and then read back before the next one uses it, so a
record dropped by deduplication never reaches a later layer and every plan
starts from compact Parquet rather than recomputing its inputs. The three
entities are independent until GOLD, so their jobs are submitted from
parallel driver threads and share the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.plans import layers
from aerolake.session import stored
from aerolake.sources import api
from aerolake.sources.store import Store
from aerolake.sources.topics import ENTITIES, TopicSource, append_messages, read_topic

RAW = {e: f"{e}_raw" for e in ENTITIES}
PARSED_RAW = {e: f"{e}_raw_parsed" for e in ENTITIES}
PROCESSED = {e: f"{e}_processed" for e in ENTITIES}
GOLD = ("airport_airspaces", "airport_obstacles")
GOLD_INPUTS = {"airport_airspaces": ("airports", "airspaces"), "airport_obstacles": ("airports", "obstacles")}

#: Tables a full refresh writes, in order.
FULL_REFRESH_TABLES = tuple(RAW.values()) + tuple(PROCESSED.values()) + GOLD
#: Tables the older job writes, in order.
LEGACY_REFRESH_TABLES = tuple(PARSED_RAW.values()) + tuple(PROCESSED.values())


def _parallel(fn, items: Iterable) -> list:
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))


def write_raw(spark: SparkSession, source: TopicSource, store: Store, entity: str) -> DataFrame:
    """Read a topic from its earliest offset and replace its RAW table."""
    return store.write_and_read(layers.raw_table(read_topic(spark, source, entity)), RAW[entity])


def write_processed(store: Store, entity: str) -> DataFrame:
    """Type the stored RAW table and replace the PROCESSED table."""
    return store.write_and_read(layers.processed_table(store.read(RAW[entity]), entity), PROCESSED[entity])


def write_gold(store: Store, name: str) -> DataFrame:
    """Join the stored PROCESSED tables and replace one GOLD table."""
    airports = store.read(PROCESSED["airports"])
    if name == "airport_obstacles":
        df = layers.airport_obstacles(airports, store.read(PROCESSED["obstacles"]))
    elif name == "airport_airspaces":
        df = layers.airport_airspaces(airports, store.read(PROCESSED["airspaces"]))
    else:
        raise ValueError(name)
    return store.write_and_read(df, name)


def refresh(spark: SparkSession, source: TopicSource, store: Store, entities: Iterable[str] = tuple(ENTITIES), gold: Iterable[str] = GOLD) -> None:
    """Rebuild RAW and PROCESSED for ``entities`` and the ``gold`` tables.

    Each entity's chain runs in its own driver thread, and each GOLD table
    starts as soon as the two PROCESSED tables it joins are written.
    """
    entities = list(entities)
    gold = list(gold)

    def chain(entity: str) -> None:
        write_raw(spark, source, store, entity)
        write_processed(store, entity)

    with ThreadPoolExecutor(max_workers=max(1, len(entities) + len(gold))) as pool:
        done = {e: pool.submit(chain, e) for e in entities}

        def gold_after_inputs(name: str) -> None:
            for e in GOLD_INPUTS[name]:
                if e in done:
                    done[e].result()
            write_gold(store, name)

        waits = [pool.submit(gold_after_inputs, name) for name in gold]
        for f in list(done.values()) + waits:
            f.result()


def table_counts(spark: SparkSession, store: Store, names: Iterable[str]) -> DataFrame:
    """``collection, n_rows`` for stored tables (Parquet counts come from file footers)."""
    names = list(names)
    counts = _parallel(lambda n: store.read(n).count(), names)
    return spark.createDataFrame(list(zip(names, counts)), "collection string, n_rows bigint")


def full_refresh(spark: SparkSession, source: TopicSource, store: Store) -> DataFrame:
    """Whole batch job: three RAW, three PROCESSED and two GOLD tables, with row counts."""
    refresh(spark, source, store)
    return table_counts(spark, store, FULL_REFRESH_TABLES)


def poll_refresh(spark: SparkSession, replies: DataFrame, topics: TopicSource, store: Store) -> DataFrame:
    """Publish the records on polled pages to ``topics`` and rebuild the eight tables from there, with row counts."""
    messages = stored(api.records_to_publish(api.listed_records(replies)), "records")
    _parallel(lambda entity: append_messages(messages.where(F.col("entity") == entity), topics, entity), ENTITIES)
    return full_refresh(spark, topics, store)


def legacy_refresh(spark: SparkSession, source: TopicSource, store: Store) -> DataFrame:
    """Older batch job: parsed RAW as columns, then PROCESSED; no GOLD. Row counts."""

    def chain(entity: str) -> None:
        parsed = store.write_and_read(layers.parsed_raw_table(read_topic(spark, source, entity), entity), PARSED_RAW[entity])
        store.write(layers.processed_from_parsed(parsed, entity), PROCESSED[entity])

    _parallel(chain, list(ENTITIES))
    return table_counts(spark, store, LEGACY_REFRESH_TABLES)
