"""Layer jobs over the sf0.01 message logs against plain-Python oracles."""

import json
import math

import pytest

from aerolake import jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_dir):
    import os

    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.fixture(scope="module")
def refreshed(spark, sf):
    """One full refresh, returning the store holding its tables."""
    from aerolake.plans.refresh import full_refresh
    from aerolake.sources.store import Store
    from aerolake.sources.topics import TopicSource

    store = Store.from_conf(spark)
    counts = {r["collection"]: r["n_rows"] for r in full_refresh(spark, TopicSource("parquet", sf), store).collect()}
    return store, counts


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("entity,table", [("airports", "airport_messages"), ("airspaces", "airspace_messages"), ("obstacles", "obstacle_messages")])
def test_raw_matches_distinct_bodies(refreshed, sf, entity, table):
    store, counts = refreshed
    expected = brute.raw_rows(brute.messages(sf, table))
    rows = store.read(f"{entity}_raw").collect()
    assert counts[f"{entity}_raw"] == len(expected) == len(rows)
    valid = {k.decode("utf-8"): v for k, v in expected.items() if k is not None and _utf8(k)}
    got = {r["json"]: (r["partition"], r["offset"]) for r in rows if r["json"] is not None}
    for text, pos in valid.items():
        assert got[text] == pos
    if None in expected:
        assert [(r["partition"], r["offset"]) for r in rows if r["json"] is None] == [expected[None]]


def _utf8(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_airports_processed_matches_oracle(refreshed, sf):
    store, _ = refreshed
    expected = brute.first_per_name(brute.raw_rows(brute.messages(sf, "airport_messages")))
    rows = {r["name"]: r for r in store.read("airports_processed").collect()}
    assert set(rows) == set(expected)
    for name, rec in expected.items():
        row = rows[name]
        assert _same(row["latitude"], brute.as_double(rec.get("lat"))), name
        assert _same(row["longitude"], brute.as_double(rec.get("lon"))), name
        assert row["country"] == rec.get("country")
        assert row["_id"] == rec.get("_id")


def test_obstacles_processed_matches_oracle(refreshed, sf):
    store, _ = refreshed
    expected = brute.first_per_name(brute.raw_rows(brute.messages(sf, "obstacle_messages")))
    rows = {r["name"]: r for r in store.read("obstacles_processed").collect()}
    assert set(rows) == set(expected)
    for name, rec in expected.items():
        assert _same(rows[name]["latitude"], brute.as_double(rec.get("latitude"))), name
        assert _same(rows[name]["longitude"], brute.as_double(rec.get("longitude"))), name


def test_airport_obstacles_equals_brute_force(refreshed):
    store, counts = refreshed
    ap = [(r["name"], r["latitude"], r["longitude"]) for r in store.read("airports_processed").collect()]
    ob = [(r["name"], r["latitude"], r["longitude"]) for r in store.read("obstacles_processed").collect()]
    expected = brute.pairs_within(ap, ob, 5.0)
    got = {(r["airport_name"], r["obstacle_name"], round(r["distance_km"], 6)) for r in store.read("airport_obstacles").collect()}
    assert got == expected
    assert counts["airport_obstacles"] == len(expected)


def test_airport_airspaces_equals_brute_force(spark, refreshed):
    from aerolake.plans.layers import airspace_points

    store, counts = refreshed
    ap = [(r["name"], r["latitude"], r["longitude"]) for r in store.read("airports_processed").collect()]
    asp = [(r["name"], r["vertex_lat"], r["vertex_lon"]) for r in airspace_points(store.read("airspaces_processed")).collect()]
    expected = brute.pairs_within(ap, asp, 30.0)
    got = {(r["airport_name"], r["airspace_name"], round(r["distance_km"], 6)) for r in store.read("airport_airspaces").collect()}
    assert got == expected
    assert counts["airport_airspaces"] == len(expected)


def test_full_refresh_reports_eight_tables(refreshed):
    _, counts = refreshed
    assert len(counts) == 8


def test_legacy_rows_equal_processed(spark, sf):
    from aerolake.plans.layers import processed_from_parsed, parsed_raw_table, processed_table, raw_table
    from aerolake.sources.topics import TopicSource, read_topic

    source = TopicSource("parquet", sf)
    msgs = read_topic(spark, source, "airports")
    legacy = processed_from_parsed(parsed_raw_table(msgs, "airports"), "airports")
    current = processed_table(raw_table(msgs), "airports")
    cols = ["name", "_id", "country", "type", "latitude", "longitude", "elevation_parsed"]
    def norm(rows):
        return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=str)

    assert norm(legacy.select(cols).collect()) == norm(current.select(cols).collect())


def _measurement(v):
    """The measurement rule on a parsed record value: object or JSON text."""
    if v is None or (isinstance(v, str) and v.strip() == ""):
        return None
    if isinstance(v, str):
        try:
            v = json.loads(v)
        except Exception:
            return (None, None, None)
    if not isinstance(v, dict):
        return (None, None, None)

    def num(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None

    def integer(x):
        return x if isinstance(x, int) and not isinstance(x, bool) and -2**31 <= x < 2**31 else None

    return (num(v.get("value")), integer(v.get("unit")), integer(v.get("referenceDatum")))


def test_airspaces_processed_matches_oracle(refreshed, sf):
    store, _ = refreshed
    expected = brute.first_per_name(brute.raw_rows(brute.messages(sf, "airspace_messages")))
    rows = {r["name"]: r for r in store.read("airspaces_processed").collect()}
    assert set(rows) == set(expected)
    for name, rec in expected.items():
        row = rows[name]
        assert _same(row["lowerLimit_value"], brute.as_double(rec.get("lowerLimit_value"))), name
        assert _same(row["upperLimit_value"], brute.as_double(rec.get("upperLimit_value"))), name
        for col in ("type", "icaoClass", "lowerLimit_unit", "upperLimit_unit"):
            v = rec.get(col)
            assert row[col] == (v if isinstance(v, int) and not isinstance(v, bool) else row[col]), (name, col)
        g = rec.get("geometry")
        if isinstance(g, str):
            assert row["geometry"] == g
        elif g is None:
            assert row["geometry"] is None
        else:
            assert json.loads(row["geometry"]) == g


def test_obstacle_measurements_match_oracle(refreshed, sf):
    store, _ = refreshed
    expected = brute.first_per_name(brute.raw_rows(brute.messages(sf, "obstacle_messages")))
    rows = {r["name"]: r for r in store.read("obstacles_processed").collect()}
    for name, rec in expected.items():
        row = rows[name]
        for col in ("elevation", "height"):
            got = row[f"{col}_parsed"]
            assert (None if got is None else tuple(got)) == _measurement(rec.get(col)), (name, col, rec.get(col))
        lighted = rec.get("lighted")
        assert row["lighted"] == (lighted if isinstance(lighted, bool) else row["lighted"])


def test_parsed_raw_is_first_record_per_name_over_all_messages(spark, sf):
    from aerolake.plans.layers import parsed_raw_table
    from aerolake.sources.topics import TopicSource, read_topic

    best = {}
    for m in brute.messages(sf, "airport_messages"):
        if m["value"] is None:
            continue
        try:
            text = m["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        for pos, rec in brute.records_of(text):
            name = rec.get("name")
            name = name if name is None or isinstance(name, str) else json.dumps(name)
            key = (m["partition"], m["offset"], pos)
            if name not in best or key < best[name][0]:
                best[name] = (key, rec)
    got = {r["name"]: r for r in parsed_raw_table(read_topic(spark, TopicSource("parquet", sf), "airports"), "airports").collect()}
    assert set(got) == set(best)
    for name, (_, rec) in best.items():
        assert got[name]["_id"] == rec.get("_id")
        assert got[name]["country"] == rec.get("country")
        lat = rec.get("lat")
        if isinstance(lat, str) or lat is None:
            assert got[name]["lat"] == lat
        else:
            assert float(got[name]["lat"]) == float(lat)
