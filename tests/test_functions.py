"""Column functions on small hand-written rows."""

import math

import pytest
from pyspark.sql import functions as F

from aerolake.functions.geo import first_vertex, haversine_km
from aerolake.functions.records import canonical_json, parse_measurement, to_double

DISTANCES = [
    ((0.0, 0.0), (0.0, 0.0), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 111.194927),
    ((0.0, 0.0), (0.0449, 0.0), 4.992652),
    ((0.0, 0.0), (0.045, 0.0), 5.003772),
    ((0.0, 0.0), (0.2697, 0.0), 29.989272),
    ((0.0, 0.0), (0.2698, 0.0), 30.000391),
    ((0.0, 179.99), (0.0, -179.99), 2.223899),
    ((89.99, 0.0), (89.99, 180.0), 2.223899),
    ((0.0, 0.0), (0.0, 180.0), 20015.086796),
]


def test_haversine_table(spark):
    rows = [(a[0], a[1], b[0], b[1], km) for a, b, km in DISTANCES]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double, km double")
    got = df.select(haversine_km("lat1", "lon1", "lat2", "lon2").alias("d"), "km").collect()
    for r in got:
        assert round(r["d"], 6) == pytest.approx(r["km"], abs=1e-6)


def test_haversine_null_and_nan_never_match(spark):
    df = spark.createDataFrame([(None, 0.0), (float("nan"), 0.0)], "lat double, lon double")
    got = df.select(haversine_km("lat", "lon", F.lit(0.0), F.lit(0.0)).alias("d")).collect()
    assert got[0]["d"] is None
    assert math.isnan(got[1]["d"])
    assert df.where(haversine_km("lat", "lon", F.lit(0.0), F.lit(0.0)) < 5).count() == 0


@pytest.mark.parametrize(
    "coords,expected",
    [
        ("[1.5,2.5]", (1.5, 2.5)),
        ("[[1.5,2.5],[3,4]]", (1.5, 2.5)),
        ("[[[[1.5,2.5],[3,4]]]]", (1.5, 2.5)),
        ("[[[5.0E-4,2.5,99],[3,4,99]]]", (0.0005, 2.5)),
        ("[]", (None, None)),
    ],
)
def test_first_vertex(spark, coords, expected):
    text = '{"type":"Polygon","coordinates":%s}' % coords
    row = spark.createDataFrame([(text,)], "g string").select(first_vertex("g").alias("v")).first()["v"]
    assert (row["lon"], row["lat"]) == expected


@pytest.mark.parametrize("text", ['{"type":"Point","coordinates":[1', "not json", None])
def test_first_vertex_bad_geometry(spark, text):
    row = spark.createDataFrame([(text,)], "g string").select(first_vertex("g").alias("v")).first()["v"]
    assert row["lon"] is None and row["lat"] is None


@pytest.mark.parametrize(
    "text,expected",
    [(" 1.5 ", 1.5), ("n/a", None), ("", None), ("1,5", None), ("1e3", 1000.0), ("-Infinity", -math.inf)],
)
def test_to_double(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(to_double("t").alias("d")).first()["d"]
    assert got == expected


def test_to_double_nan(spark):
    got = spark.createDataFrame([("NaN",)], "t string").select(to_double("t").alias("d")).first()["d"]
    assert math.isnan(got)


@pytest.mark.parametrize(
    "text,expected",
    [
        ('{"value":1}', (1.0, None, None)),
        ('{"value":"12","unit":2}', (None, 2, None)),
        ('{"value":1,"unit":2.5}', (1.0, None, None)),
        ("{oops", (None, None, None)),
        ("", None),
        (None, None),
    ],
)
def test_parse_measurement(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_measurement("t").alias("m")).first()["m"]
    assert (None if got is None else tuple(got)) == expected


def test_canonical_json_ignores_order_spacing_and_number_spelling(spark):
    texts = ['{"b": [1, 2.0], "a": {"y": 1.50, "x": "s"}}', '{"a":{"x":"s","y":1.5},"b":[1.0,2]}', '{"a":{"x":"s","y":1.5},"b":[1e0,2]}']
    got = {r["c"] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(canonical_json("t").alias("c")).collect()}
    assert len(got) == 1


def test_canonical_json_keeps_string_case_and_content(spark):
    texts = ['{"a":"X"}', '{"a":"x"}', '{"a":"1.0"}', '{"a":"1"}']
    got = [r["c"] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(canonical_json("t").alias("c")).collect()]
    assert len(set(got)) == 4


def test_canonical_json_long_strings_do_not_overflow(spark):
    # A made-up geometry string with many vertices embedded as text.
    ring = ",".join(f"[{i}.25,{i}.5]" for i in range(5000))
    text = '{"geometry":"{\\"coordinates\\":[[%s]]}"}' % ring
    got = spark.createDataFrame([(text,)], "t string").select(canonical_json("t").alias("c")).first()["c"]
    assert got is not None and len(got) > 50000
