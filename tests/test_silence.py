"""Silent entities from streams, against plain Python, however the messages are split into batches."""

import json
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from aerolake.sources.store import Store
from aerolake.sources.topics import ENTITIES, TopicSource, read_topic
from aerolake.streaming import jobs as streams
from aerolake.streaming.silence import silent_entities


def plain_silences(source_dir):
    times, latest, gap = defaultdict(set), {}, timedelta(hours=72)
    for topic, table in ENTITIES.values():
        for m in pq.read_table(f"{source_dir}/{table}.parquet").to_pylist():
            latest[topic] = max(latest.get(topic, m["timestamp"]), m["timestamp"])
            try:
                body = json.loads((m["value"] or b"").decode("utf-8"))
            except ValueError:
                continue
            for record in body if isinstance(body, list) else [body]:
                if isinstance(record, dict) and isinstance(record.get("_id"), str):
                    times[topic, record["_id"]].add(m["timestamp"])
    out = set()
    for (topic, key), found in times.items():
        ordered = [*sorted(found), None]
        out |= {(topic, key, a, b) for a, b in zip(ordered, ordered[1:]) if (b or latest[topic]) - a > gap}
    return {(t, k, a.replace(tzinfo=None), b and b.replace(tzinfo=None)) for t, k, a, b in out}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silences_in_many_batches_with_a_restart(spark, data_dir, tmp_path, folder):
    expected = plain_silences(f"{data_dir}/{folder}")
    assert any(r[3] for r in expected) and any(r[3] is None for r in expected)
    whole = TopicSource("parquet", f"{data_dir}/{folder}")
    found = silent_entities(spark, whole, Store(str(tmp_path / "whole")))
    assert {tuple(r) for r in found.collect()} == expected
    log, store = TopicSource("parquet", str(tmp_path / "log")), Store(str(tmp_path / "store"))
    # Late parts first; the second half comes after the stream has stopped.
    for half in (1, 0):
        for entity in ENTITIES:
            messages = read_topic(spark, whole, entity).where(f"pmod(hash(offset), 2) = {half}")
            messages.orderBy("timestamp", ascending=False).repartition(3, "offset").write.mode("append").parquet(log.log_path(entity))
        found = silent_entities(spark, log, store, max_files_per_trigger=2)
    assert sorted(map(str, found.collect())) == sorted(map(str, silent_entities(spark, log, store).collect()))
    rows = found.collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_repeated_batch_replaces_its_rows(spark, tmp_path):
    store = Store(str(tmp_path))
    rows = spark.createDataFrame([("t", b"a", "2026-03-01 00:00:00"), ("t", b"b", "2026-03-01 00:01:00")], "topic string, value binary, timestamp string").withColumn("timestamp", streams.F.to_timestamp("timestamp"))
    add = streams.update_window_counts(store)
    add(rows.limit(1), 0)  # as if the first try had stopped half way
    add(rows, 0)
    add(rows, 1)
    assert [r["n_messages"] for r in streams.window_counts(spark, store).collect()] == [4]
