"""Views and reports over PROCESSED/GOLD at sf0.01 against plain-Python computations."""

import json
import math

import pytest

from aerolake.plans import views
from aerolake.plans.refresh import refresh
from aerolake.sources.store import Store
from aerolake.sources.topics import TopicSource


@pytest.fixture(scope="module")
def store(spark, data_dir):
    s = Store.from_conf(spark)
    refresh(spark, TopicSource("parquet", f"{data_dir}/sf0.01"), s)
    return s


def _usable(*vals):
    return all(v is not None and not math.isnan(v) for v in vals)


def _on_globe(lat, lon):
    return _usable(lat, lon) and -90 <= lat <= 90 and -180 <= lon <= 180


def _norm_country(c):
    if c is None or c.strip() == "":
        return None
    return c.strip().upper()


def _positions(text):
    try:
        g = json.loads(text)
    except Exception:
        return None, []
    if not isinstance(g, dict):
        return None, []
    out = []

    def walk(v):
        if isinstance(v, list):
            if v and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in v):
                if len(v) >= 2:
                    out.append(v)
            else:
                for x in v:
                    walk(x)

    walk(g.get("coordinates"))
    return g.get("type"), out


def test_country_extents_and_top_countries(spark, store):
    airports = store.read("airports_processed")
    rows = airports.collect()
    groups = {}
    for r in rows:
        g = groups.setdefault(_norm_country(r["country"]), {"n": 0, "lat": [], "lon": []})
        g["n"] += 1
        if _on_globe(r["latitude"], r["longitude"]):
            g["lat"].append(r["latitude"])
            g["lon"].append(r["longitude"])
    exp = {c: (g["n"], min(g["lat"], default=None), max(g["lat"], default=None), min(g["lon"], default=None), max(g["lon"], default=None)) for c, g in groups.items()}
    got = {r["country"]: (r["n_airports"], r["min_lat"], r["max_lat"], r["min_lon"], r["max_lon"]) for r in views.country_extents(airports).collect()}
    assert got == exp
    ranked = sorted(((-g["n"], c) for c, g in groups.items() if c is not None))[:10]
    assert [(r["rank"], r["country"], r["n_airports"]) for r in views.top_countries(airports).orderBy("rank").collect()] == [
        (i + 1, c, -n) for i, (n, c) in enumerate(ranked)
    ]


def test_map_extent_and_invalid_coordinates(spark, store):
    airports, obstacles = store.read("airports_processed"), store.read("obstacles_processed")
    arows = airports.collect()
    lats = [r["latitude"] for r in arows if _usable(r["latitude"])]
    lons = [r["longitude"] for r in arows if _usable(r["longitude"])]
    got = views.map_extent(airports).first()
    assert tuple(got) == (min(lats), max(lats), min(lons), max(lons))
    exp = {}
    for entity, df in (("airport", airports), ("obstacle", obstacles)):
        for r in df.collect():
            lat, lon = r["latitude"], r["longitude"]
            if lat is None or lon is None:
                p = "missing"
            elif not all(math.isfinite(v) for v in (lat, lon)):
                p = "not_finite"
            elif not (-90 <= lat <= 90 and -180 <= lon <= 180):
                p = "out_of_range"
            else:
                continue
            exp[(entity, r["name"])] = p
    got = {(r["entity"], r["name"]): r["problem"] for r in views.invalid_coordinates(airports, obstacles).collect()}
    assert got == exp


def test_measurement_census(spark, store):
    airports, obstacles = store.read("airports_processed"), store.read("obstacles_processed")
    exp = {}
    for entity, df, fields in (("airport", airports, ("elevation",)), ("obstacle", obstacles, ("elevation", "height"))):
        for r in df.collect():
            for f in fields:
                m = r[f"{f}_parsed"]
                if m is None:
                    key = (entity, f, "missing", None, None)
                else:
                    state = "unreadable" if m["value"] is None and m["unit"] is None and m["referenceDatum"] is None else ("no_value" if m["value"] is None else "ok")
                    key = (entity, f, state, m["unit"], m["referenceDatum"])
                exp[key] = exp.get(key, 0) + 1
    got = {(r["entity"], r["field"], r["state"], r["unit"], r["referenceDatum"]): r["n_rows"] for r in views.measurement_census(airports, obstacles).collect()}
    assert got == exp


def test_gold_reports(spark, store):
    airports, obstacles = store.read("airports_processed"), store.read("obstacles_processed")
    gold = store.read("airport_obstacles").collect()
    arows = {r["name"]: r for r in airports.collect()}
    orows = {r["name"]: r for r in obstacles.collect()}
    summary = {r["airport_name"]: r for r in views.airport_obstacle_summary(airports, views.obstacle_pairs(airports, obstacles)).collect()}
    assert set(summary) == set(arows)
    for name in arows:
        pairs = [g for g in gold if g["airport_name"] == name]
        s = summary[name]
        assert s["n_obstacles"] == len(pairs)
        heights = [orows[g["obstacle_name"]]["height_parsed"]["value"] for g in pairs if orows[g["obstacle_name"]]["height_parsed"] is not None]
        heights = [h for h in heights if _usable(h)]
        assert s["max_height"] == (max(heights) if heights else None)
        assert s["n_lighted"] == sum(1 for g in pairs if orows[g["obstacle_name"]]["lighted"] is True)
        assert s["nearest_km"] == (min(g["distance_km"] for g in pairs) if pairs else None)
    exposure = {r["country"]: (r["n_airports"], r["n_exposed"]) for r in views.country_obstacle_exposure(airports, store.read("airport_obstacles")).collect()}
    exp = {}
    exposed = {g["airport_name"] for g in gold}
    for name, r in arows.items():
        n, e = exp.get(r["country"], (0, 0))
        exp[r["country"]] = (n + 1, e + (name in exposed))
    assert exposure == exp
    sweep = {r["radius_km"]: r["n_pairs"] for r in views.radius_sweep(airports, obstacles).collect()}
    assert sweep[5.0] == len(gold)
    assert [sweep[k] for k in sorted(sweep)] == sorted(sweep.values())


def test_remaining_gold_reports(spark, store):
    from tests import brute

    airports, obstacles, airspaces = (store.read(f"{e}_processed") for e in ("airports", "obstacles", "airspaces"))
    arows = {r["name"]: r for r in airports.collect()}
    orows = {r["name"]: r for r in obstacles.collect()}
    gold = store.read("airport_obstacles").collect()
    gold_asp = store.read("airport_airspaces").collect()

    pts = [(n, r["latitude"], r["longitude"]) for n, r in arows.items() if n is not None]
    close = {(a, b) for a, b, _ in brute.pairs_within(pts, pts, 1.0) if a < b}
    assert {(r["name_a"], r["name_b"]) for r in views.close_airport_pairs(airports).collect()} == close

    pairs = views.obstacle_pairs(airports, obstacles)
    exp_tall = {}
    for g in gold:
        h = orows[g["obstacle_name"]]["height_parsed"]
        if h is None or not _usable(h["value"]):
            continue
        exp_tall.setdefault(g["airport_name"], []).append((-h["value"], g["distance_km"], g["obstacle_name"]))
    exp_tall = {a: [n for _, _, n in sorted(v)[:3]] for a, v in exp_tall.items()}
    got_tall = {}
    for r in sorted(views.tall_obstacles_near_airports(pairs).collect(), key=lambda r: r["rank"]):
        got_tall.setdefault(r["airport_name"], []).append(r["obstacle_name"])
    assert got_tall == exp_tall

    for r in views.obstacle_clearance(pairs).collect():
        a, o = arows[r["airport_name"]], orows[r["obstacle_name"]]
        ae, oe, oh = a["elevation_parsed"], o["elevation_parsed"], o["height_parsed"]
        ok = all(m is not None and m["value"] is not None for m in (ae, oe, oh)) and ae["unit"] is not None and ae["unit"] == oe["unit"] == oh["unit"]
        if ok:
            assert r["unit"] == ae["unit"]
            assert r["top_above_airport"] == pytest.approx(oe["value"] + oh["value"] - ae["value"], nan_ok=True)
        else:
            assert r["top_above_airport"] is None and r["unit"] is None

    exp_types = {}
    for g in gold_asp:
        k = (g["country"], g["type"])
        n, names, mn = exp_types.get(k, (0, set(), math.inf))
        names.add(g["airport_name"])
        exp_types[k] = (n + 1, names, min(mn, g["distance_km"]))
    got_types = {(r["country"], r["type"]): (r["n_pairs"], r["n_airports"], r["min_km"]) for r in views.gold_type_counts(store.read("airport_airspaces")).collect()}
    assert got_types == {k: (n, len(names), mn) for k, (n, names, mn) in exp_types.items()}

    exposed = {g["airport_name"] for g in gold}
    exp_clear = {(n, r["country"]) for n, r in arows.items() if _usable(r["latitude"], r["longitude"]) and n not in exposed}
    assert {(r["airport_name"], r["country"]) for r in views.airports_without_obstacles(airports, store.read("airport_obstacles")).collect()} == exp_clear

    inv = {r["name"] for r in airspaces.collect() if _usable(r["lowerLimit_value"], r["upperLimit_value"])
           and r["lowerLimit_unit"] is not None and r["lowerLimit_unit"] == r["upperLimit_unit"] and r["lowerLimit_value"] > r["upperLimit_value"]}
    assert {r["name"] for r in views.airspace_limit_inversions(airspaces).collect()} == inv

    grid = {}
    for r in orows.values():
        if _on_globe(r["latitude"], r["longitude"]):
            k = (math.floor(r["latitude"]), math.floor(r["longitude"]))
            n, top, lit = grid.get(k, (0, None, 0))
            h = r["height_parsed"]["value"] if r["height_parsed"] is not None else None
            if _usable(h):
                top = h if top is None else max(top, h)
            grid[k] = (n + 1, top, lit + (r["lighted"] is True))
    got = {(r["cell_lat"], r["cell_lon"]): (r["n_obstacles"], r["max_height"], r["n_lighted"]) for r in views.obstacle_density_grid(obstacles).collect()}
    assert got == grid
