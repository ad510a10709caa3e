"""Models by held-out accuracy and brute force; exports by exact round trip."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.plans import learning, views
from aerolake.plans.refresh import refresh
from aerolake.sources.store import Store
from aerolake.sources.topics import TopicSource
from tests import brute


@pytest.fixture(scope="module")
def store(spark, data_dir):
    s = Store.from_conf(spark)
    refresh(spark, TopicSource("parquet", f"{data_dir}/sf0.1"), s, ("airports", "obstacles"), gold=[])
    return s


def test_type_classifier_beats_majority_on_held_out_rows(spark, store):
    out = learning.obstacle_type_check(store.read("obstacles_processed"))
    held = out.where("held_out").select("type", "predicted_type").collect()
    assert len(held) > 100
    accuracy = sum(r["type"] == r["predicted_type"] for r in held) / len(held)
    counts = {}
    for r in held:
        counts[r["type"]] = counts.get(r["type"], 0) + 1
    majority = max(counts.values()) / len(held)
    assert accuracy > majority + 0.2
    flagged = out.where("disagrees").count()
    assert flagged == out.where(F.col("predicted_type") != F.col("type")).count()


def test_hubs_assign_each_obstacle_to_its_nearest_centre(spark, store):
    out = learning.obstacle_hubs(store.read("obstacles_processed"), k=8).collect()
    centres = {}
    for r in out:
        centres[r["hub"]] = (r["hub_lat"], r["hub_lon"])
    assert 1 < len(centres) <= 8
    ids = sorted(centres)
    c = np.array([centres[i] for i in ids])
    pts = {r["name"]: r for r in store.read("obstacles_processed").collect()}
    for r in out[:2000]:
        p = pts[r["obstacle_name"]]
        d = brute.haversine(p["latitude"], p["longitude"], c[:, 0], c[:, 1])
        # Cosine k-means assigns the centre nearest along the great circle.
        assert ids[int(np.argmin(d))] == r["hub"] or abs(float(np.min(d)) - r["distance_km"]) < 1e-6
        assert abs(d[ids.index(r["hub"])] - r["distance_km"]) < 1e-6


def test_json_export_round_trips(spark, store):
    airports = store.read("airports_processed")
    rows = {r["name"]: r for r in airports.collect()}
    for r in views.json_export(airports).collect():
        doc = json.loads(r["doc"])
        src = rows[r["name"]]
        assert "_id" not in doc and set(doc) == set(airports.columns) - {"_id"}
        for col in ("name", "country", "icaoCode", "type", "elevation"):
            assert doc[col] == src[col]
        for col in ("latitude", "longitude"):
            v = src[col]
            if v is None:
                assert doc[col] is None
            elif math.isnan(v):
                assert doc[col] == "NaN"
            else:
                assert doc[col] == v
        m = src["elevation_parsed"]
        assert doc["elevation_parsed"] == (None if m is None else m.asDict())


def test_geojson_round_trips(spark, store):
    airports = store.read("airports_processed")
    rows = {r["name"]: r for r in airports.collect()}
    got = views.airport_geojson(airports).collect()
    valid = [n for n, r in rows.items() if r["latitude"] is not None and r["longitude"] is not None
             and not math.isnan(r["latitude"]) and not math.isnan(r["longitude"])
             and -90 <= r["latitude"] <= 90 and -180 <= r["longitude"] <= 180]
    assert sorted(map(str, (r["name"] for r in got))) == sorted(map(str, valid))
    for r in got:
        f = json.loads(r["feature"])
        src = rows[r["name"]]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        assert f["geometry"]["coordinates"] == [src["longitude"], src["latitude"]]
        assert f["properties"] == {"name": src["name"], "country": src["country"]}


def test_clusters_equal_union_find(spark, store):
    obstacles = store.read("obstacles_processed")
    rows = [(r["name"], r["latitude"], r["longitude"]) for r in obstacles.collect() if r["name"] is not None]
    edges = {(a, b) for a, b, _ in brute.pairs_within(rows, rows, 0.5) if a < b}
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    exp = {n: (min(v), len(v)) for v in comps.values() if len(v) >= 3 for n in v}
    got = {r["obstacle_name"]: (r["cluster_id"], r["cluster_size"]) for r in learning.obstacle_clusters(obstacles).collect()}
    assert exp and got == exp


def test_pair_count_estimates_within_bounds(spark, store):
    from aerolake.plans import feeds, layers

    airports, obstacles = store.read("airports_processed"), store.read("obstacles_processed")
    exact = {}
    for r in layers.airport_obstacles(airports, obstacles).collect():
        exact[r["country"]] = exact.get(r["country"], 0) + 1
    est = {r["country"]: r["est_pairs"] for r in feeds.approx_pair_counts(airports, obstacles).collect()}
    assert sum(exact.values()) > 1000
    for country, n in exact.items():
        e = est.get(country, 0.0)
        if n >= 1000:
            assert abs(e - n) <= 0.1 * n, (country, n, e)
        else:
            assert abs(e - n) <= 100, (country, n, e)
