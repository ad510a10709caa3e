"""Message rules on a small made-up topic log: dedup, records, typing, quarantine, streaming."""

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from aerolake.plans import feeds, layers
from aerolake.plans.refresh import full_refresh
from aerolake.sources.buckets import read_buckets
from aerolake.sources.store import Store
from aerolake.sources.topics import MESSAGE_SCHEMA, TopicSource, read_topic
from aerolake.streaming import jobs as streams

T0 = datetime(2026, 3, 1)

# Made-up airport messages covering the odd cases the jobs must handle.
AIRPORT_BODIES = [
    b'{"name":"APT-1","country":"C1","lat":"48.0","lon":"2.0","elevation":"{\\"value\\":120,\\"unit\\":0,\\"referenceDatum\\":1}"}',
    b'{"name":"APT-1","country":"C1","lat":"48.0","lon":"2.0","elevation":"{\\"value\\":120,\\"unit\\":0,\\"referenceDatum\\":1}"}',
    b'{"name": "APT-1", "country": "C2", "lat": "48.0", "lon": "2.0"}',
    b'{"name":"apt-1","country":"C3","lat":" 1.5 ","lon":"n/a","elevation":{"value":5,"unit":1}}',
    b'[{"name":"ARR-1","lat":1,"lon":2}, 7, {"name":"ARR-2","lat":"NaN","lon":2}]',
    b'{"limit":100,"page":1,"items":[{"name":"ITEM-1"}]}',
    b'{"country":"C9"}',
    b'{"name":null,"country":"C8"}',
    b'{"name":"BAD',
    b"",
    b"   ",
    b"null",
    b"42",
    b"[]",
    b"{}",
    b'{"name":"caf\xe9"}',
    None,
]

OBSTACLE_BODIES = [
    b'{"name":"OBS-1","type":2,"latitude":"48.01","longitude":"2.0","elevation":"{\\"value\\":90,\\"unit\\":0,\\"referenceDatum\\":1}","height":"{\\"value\\":45,\\"unit\\":0,\\"referenceDatum\\":0}"}',
]

AIRSPACE_BODIES = [
    b'{"name":"ASP-1","type":4,"lowerLimit_value":"0","upperLimit_value":"2500","geometry":"{\\"type\\":\\"Polygon\\",\\"coordinates\\":[[[2.0,48.1],[2.5,48.1],[2.5,48.6],[2.0,48.1]]]}"}',
]


def _write_log(spark, folder, table, topic, bodies, files=1):
    rows = [(None, b, topic, 0, i, T0 + timedelta(minutes=i), 0) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    df.repartition(files).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))


@pytest.fixture(scope="module")
def log(spark):
    folder = tempfile.mkdtemp(prefix="aerolake-log-")
    _write_log(spark, folder, "airport_messages", "feed.airports", AIRPORT_BODIES)
    _write_log(spark, folder, "obstacle_messages", "feed.obstacles", OBSTACLE_BODIES)
    _write_log(spark, folder, "airspace_messages", "feed.airspaces", AIRSPACE_BODIES)
    return TopicSource("parquet", folder)


@pytest.fixture(scope="module")
def tables(spark, log):
    store = Store(tempfile.mkdtemp(prefix="aerolake-store-"))
    counts = {r["collection"]: r["n_rows"] for r in full_refresh(spark, log, store).collect()}
    return store, counts


def test_raw_keeps_each_distinct_body(tables):
    store, counts = tables
    assert counts["airports_raw"] == len(set(AIRPORT_BODIES))
    raw = store.read("airports_raw").collect()
    first = {r["json"]: r["offset"] for r in raw}
    assert first[AIRPORT_BODIES[0].decode()] == 0
    assert sum(1 for r in raw if r["json"] is None) == 1


def test_processed_rules(tables):
    store, _ = tables
    rows = {r["name"]: r for r in store.read("airports_processed").collect()}
    # first arrival wins, names are case-sensitive
    assert rows["APT-1"]["country"] == "C1"
    assert rows["apt-1"]["latitude"] == 1.5 and rows["apt-1"]["longitude"] is None
    # an elevation object reads like the same text
    assert tuple(rows["apt-1"]["elevation_parsed"]) == (5.0, 1, None)
    assert tuple(rows["APT-1"]["elevation_parsed"]) == (120.0, 0, 1)
    # top-level arrays give one record per object element
    assert rows["ARR-1"]["latitude"] == 1.0
    assert rows["ARR-2"]["latitude"] != rows["ARR-2"]["latitude"]  # NaN
    # NULL and missing names are one group: the API page, {"country":"C9"}, ...
    assert None in rows
    assert "BAD" not in rows and "caf�" not in rows
    assert set(rows) == {"APT-1", "apt-1", "ARR-1", "ARR-2", None}


def test_gold_example(tables):
    store, counts = tables
    obs = store.read("airport_obstacles").collect()
    asp = store.read("airport_airspaces").collect()
    assert [(r["airport_name"], r["obstacle_name"], round(r["distance_km"], 6)) for r in obs] == [("APT-1", "OBS-1", 1.111949)]
    assert [(r["airport_name"], r["airspace_name"], round(r["distance_km"], 6)) for r in asp] == [("APT-1", "ASP-1", 11.119493)]


def test_malformed_reasons(spark, log):
    msgs = read_topic(spark, log, "airports")
    got = {r["offset"]: (r["reason"], r["size"]) for r in feeds.malformed_messages(msgs).collect()}
    assert got == {
        8: ("not_json", len(AIRPORT_BODIES[8])),
        9: ("empty", 0),
        10: ("empty", 3),
        11: ("not_record", 4),
        12: ("not_record", 2),
        13: ("not_record", 2),
        15: ("encoding", len(AIRPORT_BODIES[15])),
        16: ("null", None),
    }


def test_empty_topic_gives_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="aerolake-empty-")
    for table, topic in (("airport_messages", "feed.airports"), ("airspace_messages", "feed.airspaces"), ("obstacle_messages", "feed.obstacles")):
        _write_log(spark, folder, table, topic, [])
    store = Store(tempfile.mkdtemp(prefix="aerolake-store-"))
    counts = {r["collection"]: r["n_rows"] for r in full_refresh(spark, TopicSource("parquet", folder), store).collect()}
    assert len(counts) == 8 and set(counts.values()) == {0}
    assert store.read("airports_processed").columns[:9] == [
        "name", "_id", "icaoCode", "type", "country", "elevation", "latitude", "longitude", "elevation_parsed",
    ]


def test_streaming_raw_survives_restart_and_many_batches(spark):
    folder = tempfile.mkdtemp(prefix="aerolake-stream-")
    bodies = [json.dumps({"name": f"S{i % 7}", "v": i % 5}).encode() for i in range(60)] + [None, None]
    rows = [(None, b, "feed.airports", 0, i, T0 + timedelta(seconds=i), 0) for i, b in enumerate(bodies)]
    log_dir = os.path.join(folder, "airport_messages.parquet")
    first, second = rows[:30], rows[30:]
    spark.createDataFrame(first, MESSAGE_SCHEMA).repartition(3).write.parquet(log_dir)
    source = TopicSource("parquet", folder)
    store = Store(tempfile.mkdtemp(prefix="aerolake-store-"))
    streams.ingest_raw_stream(spark, source, store, "airports", max_files_per_trigger=1)
    # restart after more messages arrived, replaying nothing twice
    spark.createDataFrame(second, MESSAGE_SCHEMA).repartition(4).write.mode("append").parquet(log_dir)
    streams.ingest_raw_stream(spark, source, store, "airports", max_files_per_trigger=1)
    streams.ingest_raw_stream(spark, source, store, "airports", max_files_per_trigger=1)
    got = sorted((r["json"] or "") for r in spark.read.parquet(streams.raw_stream_path(store, "airports")).collect())
    assert got == sorted((b.decode() if b is not None else "") for b in set(bodies))


def test_streaming_processed_equals_batch(spark, log):
    store = Store(tempfile.mkdtemp(prefix="aerolake-store-"))
    streams.stream_processed(spark, log, store, "airports")
    streams.stream_processed(spark, log, store, "airports")
    got = {r["name"]: (r["country"], r["latitude"]) for r in streams.read_processed_stream(spark, store, "airports").collect()}
    batch = layers.processed_table(layers.raw_table(read_topic(spark, log, "airports")), "airports")
    exp = {r["name"]: (r["country"], r["latitude"]) for r in batch.collect()}
    assert {k: str(v) for k, v in got.items()} == {k: str(v) for k, v in exp.items()}


def test_merge_latest_any_batch_order(spark, log):
    from aerolake.plans import history

    recs = history.latest_records(read_topic(spark, log, "airports"))
    a, b = recs.where(F.col("offset") < 4), recs.where(F.col("offset") >= 4)
    one = history.merge_latest(None, recs)
    two = history.merge_latest(history.merge_latest(None, b), a)
    again = history.merge_latest(two, a)

    def rows(df):
        return sorted(str(tuple(r)) for r in df.collect())

    assert rows(one) == rows(two) == rows(again)
    assert {r["name"]: r["country"] for r in one.collect()}["APT-1"] == "C2"


def _split_log(spark, sf, folder, table, parts):
    """Copy a message log into ``parts`` files written newest offsets first."""
    df = spark.read.parquet(f"{sf}/{table}.parquet")
    path = os.path.join(folder, f"{table}.parquet")
    bounds = df.agg(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in reversed(range(parts)):
        chunk = df.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(path)


def test_streaming_upsert_and_gold_over_many_batches(spark, data_dir):
    from aerolake.plans.refresh import refresh

    sf = f"{data_dir}/sf0.001"
    folder = tempfile.mkdtemp(prefix="aerolake-split-")
    for table in ("airport_messages", "obstacle_messages", "airspace_messages"):
        _split_log(spark, sf, folder, table, 4)
    source = TopicSource("parquet", folder)
    store = Store(tempfile.mkdtemp(prefix="aerolake-store-"))
    streams.stream_processed(spark, source, store, "airports", max_files_per_trigger=1)
    streams.stream_gold(spark, source, store, "airport_obstacles", max_files_per_trigger=1)
    streams.stream_gold(spark, source, store, "airport_airspaces", max_files_per_trigger=1)
    batch_store = Store(tempfile.mkdtemp(prefix="aerolake-store-"))
    refresh(spark, TopicSource("parquet", sf), batch_store, ("airports", "obstacles", "airspaces"))
    cols = ["name", "country", "latitude", "longitude"]

    def rows(df, c):
        return sorted(str(tuple(r)) for r in df.select(c).collect())

    assert rows(streams.read_processed_stream(spark, store, "airports"), cols) == rows(batch_store.read("airports_processed"), cols)
    gold_cols = ["airport_name", "obstacle_name", "country", "type"]
    assert rows(streams.read_gold_stream(spark, store, "airport_obstacles"), gold_cols) == rows(batch_store.read("airport_obstacles"), gold_cols)
    asp_cols = ["airport_name", "airspace_name", "country", "type"]
    assert rows(streams.read_gold_stream(spark, store, "airport_airspaces"), asp_cols) == rows(batch_store.read("airport_airspaces"), asp_cols)


def test_stored_latest_merge_in_any_batch_order(spark, log):
    from aerolake.plans import history

    recs = history.latest_records(read_topic(spark, log, "airports"))
    a, b = recs.where(F.col("offset") < 4), recs.where(F.col("offset") >= 4)
    one, two = (tempfile.mkdtemp(prefix="aerolake-latest-") + "/t" for _ in range(2))
    streams.merge_first(spark, one, recs, order=history.TIME_ORDER, keep="last")
    streams.merge_first(spark, two, b, order=history.TIME_ORDER, keep="last")
    streams.merge_first(spark, two, a, order=history.TIME_ORDER, keep="last")
    streams.merge_first(spark, two, b, order=history.TIME_ORDER, keep="last")

    def rows(path):
        return sorted(str(tuple(r)) for r in read_buckets(spark, path).drop("_bucket").collect())

    assert rows(one) == rows(two) == sorted(str(tuple(r)) for r in history.merge_latest(None, recs).collect())
