"""Operators on small hand-written inputs, checked against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from aerolake.operators.components import connected_components
from aerolake.operators.dedup import dedup_content, first_per_key
from aerolake.operators.radius_join import home_cube, radius_join, split_hot_cubes
from aerolake.operators.sequence import max_before, number_in_key, previous_value
from tests import brute


def _points(seed, n):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        kind = i % 4
        if kind == 0:  # near the north pole
            lat, lon = rnd.uniform(89.5, 90.0), rnd.uniform(-180, 180)
        elif kind == 1:  # across the antimeridian
            lat, lon = rnd.uniform(-1, 1), rnd.choice([rnd.uniform(179.5, 180), rnd.uniform(-180, -179.5)])
        elif kind == 2:  # near the south pole
            lat, lon = rnd.uniform(-90, -89.5), rnd.uniform(-180, 180)
        else:
            lat, lon = rnd.uniform(-60, 60), rnd.uniform(-180, 180)
        pts.append((f"p{i}", lat, lon))
    return pts


@pytest.mark.parametrize("radius", [5.0, 30.0, 300.0])
def test_grid_join_equals_all_pairs(spark, radius):
    left = _points(1, 300)
    right = _points(2, 400) + [("dup", 0.0, 180.0), ("dup", 0.0, 180.0), ("nan", math.nan, 0.0), ("null", None, 1.0)]
    ldf = spark.createDataFrame(left, "k string, lat double, lon double")
    rdf = spark.createDataFrame(right, "k string, lat double, lon double")
    kwargs = dict(left_point=("lat", "lon"), right_point=("lat", "lon"), radius_km=radius, left_cols=[F.col("k").alias("a")], right_cols=[F.col("k").alias("b")])
    grid = sorted((r["a"], r["b"], round(r["distance_km"], 6)) for r in radius_join(ldf, rdf, **kwargs).collect())
    cross = sorted((r["a"], r["b"], round(r["distance_km"], 6)) for r in radius_join(ldf, rdf, strategy="cross", **kwargs).collect())
    assert grid == cross
    expected = brute.pairs_within(left, [p for p in right if p[0] != "dup"], radius)
    dups = brute.pairs_within(left, [("dup", 0.0, 180.0)], radius)
    assert len(grid) == len(expected) + 2 * len(dups)


def test_crowded_cube_is_split_without_losing_pairs(spark):
    rnd = random.Random(5)
    crowd = [(f"c{i}", rnd.uniform(48.0, 48.1), rnd.uniform(11.0, 11.1)) for i in range(600)]
    rows = crowd + _points(6, 300) + [("same", 48.05, 11.05)] * 3
    left = spark.createDataFrame(rows, "a string, lat double, lon double")
    right = spark.createDataFrame(rows, "b string, lat double, lon double")
    kwargs = dict(left_point=("lat", "lon"), right_point=("lat", "lon"), radius_km=5.0, left_cols=["a"], right_cols=["b"])
    grid = sorted(tuple(r) for r in radius_join(left, right, cube_rows=50, **kwargs).select("a", "b").collect())
    assert grid == sorted(tuple(r) for r in radius_join(left, right, strategy="cross", **kwargs).select("a", "b").collect())

    cubes = [home_cube(side.selectExpr("*", "1.0D x", "1.0D y", "1.0D z"), "", 1.0) for side in (left, right)]
    keys = ["_cx", "_cy", "_cz", "_lb", "_rb"]
    for side in split_hot_cubes(*cubes, rows=50):  # all points are in one cube here
        assert side.groupBy(*keys).count().agg(F.max("count")).first()[0] < 100


def test_radius_is_strict(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0)], "k string, lat double, lon double")
    other = spark.createDataFrame([("b", 0.045, 0.0)], "k string, lat double, lon double")
    d = radius_join(df, other, ("lat", "lon"), ("lat", "lon"), 6.0, ["k"], [F.col("k").alias("k2")]).first()["distance_km"]
    assert radius_join(df, other, ("lat", "lon"), ("lat", "lon"), d, ["k"], [F.col("k").alias("k2")]).count() == 0


def test_dedup_content_keeps_first_arrival_and_null_group(spark):
    rows = [(b"a", 0, 5), (b"a", 0, 2), (b" a", 1, 0), (None, 0, 7), (None, 1, 1), (b"\xff", 0, 9), (b"\xfe", 0, 10)]
    df = spark.createDataFrame(rows, "value binary, partition int, offset bigint")
    got = {(None if r["value"] is None else bytes(r["value"])): (r["partition"], r["offset"]) for r in dedup_content(df).collect()}
    assert got == {b"a": (0, 2), b" a": (1, 0), None: (0, 7), b"\xff": (0, 9), b"\xfe": (0, 10)}


def test_first_per_key_null_and_case(spark):
    rows = [("A", 1, "x"), ("a", 2, "y"), ("A", 0, "z"), (None, 5, "n1"), (None, 3, "n2")]
    df = spark.createDataFrame(rows, "name string, o int, v string")
    got = {r["name"]: r["v"] for r in first_per_key(df, ["name"], ["o"]).collect()}
    assert got == {"A": "z", "a": "y", None: "n2"}


def test_previous_value_across_partitions(spark):
    # One hot key with most rows, plus repeated copies of some rows.
    rows = [("k", t, f"v{t % 3}") for t in range(500)] + [("j", t, "same") for t in range(0, 50, 7)] + [("k", 10, "v1")] * 5
    df = spark.createDataFrame(rows, "key string, t int, v string")
    out = previous_value(df, ["key"], ["t"], "v", "prev", partitions=7).collect()
    assert len(out) == len(set(rows))
    got = {(r["key"], r["t"]): (r["prev"], r["has_prev"]) for r in out}
    for key in ("k", "j"):
        seq = sorted({(t, v) for k, t, v in rows if k == key})
        for i, (t, _) in enumerate(seq):
            assert got[(key, t)] == ((seq[i - 1][1], True) if i else (None, False))


def test_max_before_across_buckets(spark):
    rnd = random.Random(5)
    rows = [("p", o, rnd.randint(0, 1000)) for o in range(200)]
    df = spark.createDataFrame(rows, "key string, o bigint, ts bigint")
    got = {r["o"]: r["high"] for r in max_before(df, ["key"], F.floor(F.col("o") / 16), F.col("o"), "ts").collect()}
    for o in range(200):
        earlier = [ts for _, oo, ts in rows if oo < o]
        assert got[o] == (max(earlier) if earlier else None)


def test_connected_components_long_chain(spark):
    # A chain of 60 vertices plus a separate triangle and a loner.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(59)]
    tri = [("t1", "t2"), ("t2", "t3"), ("t3", "t1")]
    vertices = [f"c{i:03d}" for i in range(60)] + ["t1", "t2", "t3", "z"]
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(chain + tri, "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert {got[f"c{i:03d}"] for i in range(60)} == {"c000"}
    assert {got["t1"], got["t2"], got["t3"]} == {"t1"}
    assert got["z"] == "z"


def test_next_value_with_descending_order(spark):
    rows = [("k", t, t * 10) for t in range(300)] + [("j", t, t) for t in range(0, 30, 4)]
    df = spark.createDataFrame(rows, "key string, t int, v int")
    out = previous_value(df, ["key"], ["t"], "v", "nxt", partitions=5, descending=True).collect()
    got = {(r["key"], r["t"]): (r["nxt"], r["has_nxt"]) for r in out}
    for key in ("k", "j"):
        seq = sorted((t, v) for k, t, v in rows if k == key)
        for i, (t, _) in enumerate(seq):
            assert got[(key, t)] == ((seq[i + 1][1], True) if i + 1 < len(seq) else (None, False))


def test_number_in_key_splits_a_hot_key(spark):
    rows = [("hot", i) for i in range(1000)] + [(f"k{i % 9}", i) for i in range(90)] + [(None, 5), (None, 3)]
    df = spark.createDataFrame(rows, "key string, o int")
    got = {(r["key"], r["o"]): r["n"] for r in number_in_key(df, ["key"], ["o"], partitions=6).collect()}
    for key in {k for k, _ in rows}:
        for i, o in enumerate(sorted(o for k, o in rows if k == key)):
            assert got[(key, o)] == i + 1


def test_components_of_a_long_shuffled_chain(spark):
    """6,000 vertices in random order along one chain, beside a short one, stay two components."""
    import random

    from aerolake.operators.components import connected_components

    names = [f"v{i:05d}" for i in range(6010)]
    random.Random(7).shuffle(names)
    long, short = names[:6000], names[6000:]
    edges = [*zip(long, long[1:]), *zip(short, short[1:]), (long[0], long[0])]
    got = connected_components(
        spark.createDataFrame([(n,) for n in [*names, "w"]], "id string"), spark.createDataFrame(edges, "src string, dst string")
    )
    found = {r["id"]: r["component"] for r in got.collect()}
    assert found == {**{n: min(long) for n in long}, **{n: min(short) for n in short}, "w": "w"}


def test_a_side_of_many_points_is_never_broadcast(spark):
    points = spark.range(60_000).selectExpr("id", "id % 170 - 85.0 AS lat", "id % 359 - 179.0 AS lon")
    pairs = radius_join(points, points, ("lat", "lon"), ("lat", "lon"), 0.5, [F.col("id").alias("a")], [F.col("id").alias("b")])
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_cx" in plan and "BroadcastHashJoin [_cx#" not in plan.split("SortMergeJoin")[0]
