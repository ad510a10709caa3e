"""Changes of the GOLD pairs and nested documents, against whole tables compared in Python."""

from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.plans import layers, views
from aerolake.plans import refresh as rf
from aerolake.sources.store import Store
from aerolake.sources.topics import ENTITIES, TopicSource, read_topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def gold_pairs(spark, source_dir, condition):
    """``{(collection, airport, other): km}`` of a full refresh over the chosen messages."""
    tables = {}
    for entity in ENTITIES:
        messages = read_topic(spark, TopicSource("parquet", source_dir), entity).where(condition)
        tables[entity] = layers.processed_table(layers.raw_table(messages), entity).persist()
    found = {}
    for r in layers.airport_airspaces(tables["airports"], tables["airspaces"]).collect():
        found["airport_airspaces", r["airport_name"], r["airspace_name"]] = r["distance_km"]
    for r in layers.airport_obstacles(tables["airports"], tables["obstacles"]).collect():
        found["airport_obstacles", r["airport_name"], r["obstacle_name"]] = r["distance_km"]
    return found


@pytest.mark.parametrize("since", [datetime(2026, 3, 8, tzinfo=timezone.utc), datetime(2020, 1, 1, tzinfo=timezone.utc), datetime(2030, 1, 1, tzinfo=timezone.utc)])
def test_changes_equal_two_full_refreshes(spark, source_dir, since):
    old, new = gold_pairs(spark, source_dir, F.col("timestamp") < F.lit(since)), gold_pairs(spark, source_dir, F.lit(True))
    expected = {k: ("appeared", None, km) for k, km in new.items() if k not in old} | {k: ("vanished", km, None) for k, km in old.items() if k not in new}
    expected |= {k: ("moved", old[k], km) for k, km in new.items() if k in old and abs(old[k] - km) > 1e-6}
    rows = jobs.gold_changes(spark, source_dir, since).collect()
    got = {(r["collection"], r["airport_name"], r["other_name"]): (r["change"], r["old_km"], r["new_km"]) for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row)
    if since.year == 2026:
        assert {c for c, _, _ in expected.values()} >= {"appeared", "moved"}


def test_dossiers_hold_every_pair_nearest_first(spark, source_dir, tmp_path):
    store = Store(str(tmp_path))
    rf.refresh(spark, TopicSource("parquet", source_dir), store)
    tables = {name: store.read(name) for name in ("airports_processed", *rf.GOLD)}
    got = views.airport_dossiers(*tables.values()).collect()
    lists = defaultdict(lambda: defaultdict(list))
    for column, table, name in (("airspaces", "airport_airspaces", "airspace_name"), ("obstacles", "airport_obstacles", "obstacle_name")):
        for r in sorted(tables[table].collect(), key=lambda r: (r["distance_km"], r[name] is None, r[name] or "")):
            lists[r["airport_name"]][column].append((r[name], r["type"], round(r["distance_km"], 3)))
    assert sorted(map(str, ((r["name"], r["country"]) for r in got))) == sorted(map(str, ((r["name"], r["country"]) for r in tables["airports_processed"].collect())))
    for r in got:
        for column in ("airspaces", "obstacles"):
            assert [(e["name"], e["type"], pytest.approx(e["distance_km"], abs=0.0011)) for e in r[column]] == lists[r["name"]][column]
    assert sum(len(r["obstacles"]) for r in got) == tables["airport_obstacles"].count()


def test_dossier_ties_and_nameless_airport(spark):
    airports = spark.createDataFrame([(None, 1.0), ("A", 2.0), ("a", 3.0)], "name string, latitude double").selectExpr("*", "'X' country", "0D longitude", "CAST(NULL AS struct<value:double,unit:int,referenceDatum:int>) elevation_parsed")
    near = [("A", "b", 1.0), ("A", None, 1.0 + 2e-10), ("A", "a", 1.0 + 4e-10), ("A", "z", 0.5), (None, "n", 2.0)]
    pairs = spark.createDataFrame([(a, o, 1, d) for a, o, d in near], "airport_name string, obstacle_name string, type long, distance_km double")
    got = {r["name"]: r for r in views.airport_dossiers(airports, pairs.limit(0).withColumnRenamed("obstacle_name", "airspace_name"), pairs).collect()}
    assert [e["name"] for e in got["A"]["obstacles"]] == ["z", "a", "b", None]
    assert [e["name"] for e in got[None]["obstacles"]] == ["n"] and got["a"]["obstacles"] == [] == got["A"]["airspaces"]
