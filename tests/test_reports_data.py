"""Report jobs over the sf0.01 message logs against plain-Python oracles."""

import json
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.plans import feeds, history
from aerolake.plans.refresh import refresh
from aerolake.sources.store import Store
from aerolake.sources.topics import TopicSource, read_topic
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf(request, data_dir):
    import os

    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables not present")
    return path


@pytest.fixture(scope="module")
def source(sf):
    return TopicSource("parquet", sf)


@pytest.fixture(scope="module")
def store(spark, source):
    s = Store.from_conf(spark)
    refresh(spark, source, s, gold=[])
    return s


def _points(df, lat="latitude", lon="longitude"):
    return [(r["name"], r[lat], r[lon]) for r in df.collect() if r[lat] is not None and r[lon] is not None and not math.isnan(r[lat]) and not math.isnan(r[lon])]


def _ranked(query, cands, k):
    out = {}
    cl = np.array([[c[1], c[2]] for c in cands])
    for name, lat, lon in query:
        d = brute.haversine(lat, lon, cl[:, 0], cl[:, 1])
        order = sorted(range(len(cands)), key=lambda j: (round(float(d[j]), 9), cands[j][0] is None, cands[j][0] or ""))
        out[name] = [(cands[j][0], round(float(d[j]), 6)) for j in order[:k]]
    return out


def _inside(px, py, polys):
    for poly in polys:
        around = []
        for ring in poly:
            n, crossings = len(ring), 0
            for i in range(n):
                (xi, yi), (xj, yj) = ring[i][:2], ring[(i + 1) % n][:2]
                if (yi > py) != (yj > py) and px < (xj - xi) * (py - yi) / (yj - yi) + xi:
                    crossings += 1
            around.append(crossings % 2 == 1)
        if around and around[0] and not any(around[1:]):
            return True
    return False


def _polygons(text):
    try:
        g = json.loads(text)
    except Exception:
        return None
    if not isinstance(g, dict):
        return None
    if g.get("type") == "Polygon":
        return [g.get("coordinates")]
    if g.get("type") == "MultiPolygon":
        return g.get("coordinates")
    return None


def test_late_messages_and_offset_ranges(spark, source, sf):
    msgs = feeds.union_topics({e: read_topic(spark, source, e) for e in ("airports", "obstacles")})
    rows = brute.messages(sf, "airport_messages") + brute.messages(sf, "obstacle_messages")
    by_part = {}
    for m in rows:
        by_part.setdefault((m["topic"], m["partition"]), []).append(m)
    exp = {}
    for key, ms in by_part.items():
        ms.sort(key=lambda m: m["offset"])
        high = None
        for m in ms:
            ts = m["timestamp"]
            if high is not None and (high - ts).total_seconds() > 300:
                exp[(key[0], key[1], m["offset"])] = round((high - ts).total_seconds(), 6)
            high = ts if high is None else max(high, ts)
    got = {(r["topic"], r["partition"], r["offset"]): round(r["lateness_s"], 6) for r in feeds.late_messages(msgs).collect()}
    assert got == exp
    ranges = {(r["topic"], r["partition"]): (r["n_messages"], r["n_missing"]) for r in feeds.partition_offset_ranges(msgs).collect()}
    for key, ms in by_part.items():
        offs = {m["offset"] for m in ms}
        assert ranges[key] == (len(ms), max(offs) - min(offs) + 1 - len(offs))


def _canon(text):
    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, Decimal):
            return str(v.normalize()) if v != 0 else "0"
        return v

    try:
        return json.dumps(norm(json.loads(text, parse_float=Decimal, parse_int=Decimal)), sort_keys=True)
    except Exception:
        return None


def test_canonical_payload_dedup(spark, source, sf):
    msgs = read_topic(spark, source, "airports")
    groups = {}
    for m in brute.messages(sf, "airport_messages"):
        v = m["value"]
        c = None
        if v is not None:
            try:
                c = _canon(v.decode("utf-8"))
            except UnicodeDecodeError:
                c = None
        key = ("c", c) if c is not None else ("b", v)
        g = groups.setdefault(key, {"first": None, "n": 0, "texts": set()})
        pos = (m["partition"], m["offset"])
        g["first"] = pos if g["first"] is None or pos < g["first"] else g["first"]
        g["n"] += 1
        if v is not None:
            g["texts"].add(v)
    exp = sorted((g["first"], g["n"], len(g["texts"])) for g in groups.values())
    got = sorted(((r["partition"], r["offset"]), r["n_messages"], r["n_texts"]) for r in feeds.canonical_payload_dedup(msgs).collect())
    assert got == exp


def _records_in_time_order(sf, table):
    out = []
    for m in brute.messages(sf, table):
        if m["value"] is None:
            continue
        try:
            text = m["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        for pos, rec in brute.records_of(text):
            out.append(((m["timestamp"], m["partition"], m["offset"], pos), rec))
    out.sort(key=lambda x: x[0])
    return out


def test_entity_versions(spark, source, sf):
    msgs = read_topic(spark, source, "airports")
    exp = {}
    for (ts, *_), rec in _records_in_time_order(sf, "airport_messages"):
        _id = rec.get("_id")
        if not isinstance(_id, str):
            continue
        versions = exp.setdefault(_id, {})
        ts = ts.replace(tzinfo=None)
        c = _canon(json.dumps(rec))
        v = versions.setdefault(c, [len(versions) + 1, ts, ts, 0])
        v[2] = max(v[2], ts)
        v[3] += 1
    got = {}
    for r in history.entity_versions(msgs).collect():
        got.setdefault(r["_id"], {})[r["version"]] = (r["first_seen"], r["last_seen"], r["n_records"])
    assert set(got) == set(exp)
    for _id, versions in exp.items():
        assert {n: (f, l, c) for n, f, l, c in versions.values()} == got[_id]


def test_poll_change_feed(spark, source, sf):
    msgs = read_topic(spark, source, "airports")
    last = {}
    exp = {}
    for (ts, *_), rec in _records_in_time_order(sf, "airport_messages"):
        name = rec.get("name")
        if name is None:
            continue
        name = name if isinstance(name, str) else json.dumps(name)
        c = _canon(json.dumps(rec))
        change = "new" if name not in last else ("changed" if last[name] != c else None)
        last[name] = c
        if change:
            start = ts.replace(minute=ts.minute - ts.minute % 6, second=0, microsecond=0).replace(tzinfo=None)
            exp[(start, name, change)] = exp.get((start, name, change), 0) + 1
    got = {(r["window_start"], r["name"], r["change"]): r["n_events"] for r in history.poll_change_feed(msgs).collect()}
    assert got == exp


def test_sketches_within_bounds(spark, source, store, sf):
    msgs = feeds.union_topics({e: read_topic(spark, source, e) for e in ("airports", "obstacles")})
    got = {r["topic"]: (r["approx_names"], r["exact_records"]) for r in feeds.approx_distinct_names(msgs).collect()}
    for table, topic in (("airport_messages", "feed.airports"), ("obstacle_messages", "feed.obstacles")):
        names, n = set(), 0
        for _, rec in _records_in_time_order(sf, table):
            n += 1
            if rec.get("name") is not None:
                names.add(rec["name"] if isinstance(rec["name"], str) else json.dumps(rec["name"]))
        assert got[topic][1] == n
        assert abs(got[topic][0] - len(names)) <= 0.05 * len(names)
    q = feeds.approx_height_quantiles(store.read("obstacles_processed")).collect()
    heights = {}
    for r in store.read("obstacles_processed").collect():
        h = r["height_parsed"]["value"] if r["height_parsed"] else None
        if h is not None and not math.isnan(h):
            heights.setdefault(r["type"], []).append(h)
    for r in q:
        vals = sorted(heights[r["type"]])
        n = len(vals)
        assert r["n"] == n
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(rank - p * n) <= max(0.01 * n, 1) for rank in ranks)


def _segment_km(lat, lon, a, b):
    """Least distance from a point to a lon/lat segment, sampled every 0.002 degrees."""
    span = max(abs(b[0] - a[0]), abs(b[1] - a[1]))
    t = np.linspace(0.0, 1.0, max(50, int(span / 0.002) + 2))
    lons = a[0] + t * (b[0] - a[0])
    lats = a[1] + t * (b[1] - a[1])
    return float(np.min(brute.haversine(lat, lon, lats, lons)))


def test_history_merge_in_batches_equals_rebuild(spark, source):
    import tempfile

    from pyspark.sql import functions as F

    msgs = read_topic(spark, source, "airports")
    folder = tempfile.mkdtemp(prefix="aerolake-history-")
    obs, hist = f"{folder}/obs", f"{folder}/hist"
    # later offsets first, then the rest, then a replay of the first batch
    late = msgs.where(F.col("offset") >= 60)
    history.merge_history(spark, obs, hist, late)
    history.merge_history(spark, obs, hist, msgs.where(F.col("offset") < 60))
    merged = history.merge_history(spark, obs, hist, late)
    rebuilt = history.entity_history(msgs)

    def rows(df):
        return sorted(str(tuple(r)) for r in df.select("_id", "valid_from", "valid_to", "is_current", "name").collect())

    assert rows(merged) == rows(rebuilt)
    assert merged.where("is_current").groupBy("_id").count().where("count > 1").count() == 0


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, (float, Decimal)):
        return "num"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def _merged(kinds):
    k = set(kinds) - {"null"}
    if not k:
        return "string"
    if k <= {"int"}:
        return "bigint"
    if k <= {"int", "num"}:
        return "double"
    if len(k) == 1:
        return {"bool": "boolean", "object": "struct", "array": "array"}.get(next(iter(k)), "string")
    return "string"


def _raw_records(sf, table):
    out = []
    for body in brute.raw_rows(brute.messages(sf, table)):
        if body is None:
            continue
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            continue
        try:
            json.loads(text, parse_float=Decimal)
        except Exception:
            continue
        for _, rec in brute.records_of(text):
            out.append((body, json.loads(json.dumps(rec), parse_float=Decimal)))
    return out


def test_infer_schema_unknown_fields_and_name_conflicts(spark, source, sf):
    from aerolake.plans.refresh import write_raw
    from aerolake.sources.store import Store as _Store

    store = _Store.from_conf(spark)
    raw = write_raw(spark, source, store, "airports").withColumn("topic", F.lit("feed.airports"))
    recs = _raw_records(sf, "airport_messages")
    kinds, counts = {}, {}
    for _, rec in recs:
        for k, v in rec.items():
            kinds.setdefault(k, []).append(_kind(v))
    exp = {k: (_merged(v), sum(x != "null" for x in v), sum(x == "null" for x in v)) for k, v in kinds.items()}
    got = {r["field"]: (r["json_type"], r["n_records"], r["n_null"]) for r in feeds.infer_feed_schema(raw).collect()}
    assert got == exp

    used = set(feeds.USED_FIELDS["airports"])
    exp_unknown = {}
    for body, rec in recs:
        for k in rec:
            if k not in used:
                n, bodies = exp_unknown.get(k, (0, set()))
                bodies.add(body)
                exp_unknown[k] = (n + 1, bodies)
    got_unknown = {r["field"]: (r["n_records"], r["n_bodies"]) for r in feeds.unknown_fields_report(raw, {"feed.airports": "airports"}).collect()}
    assert got_unknown == {k: (n, len(b)) for k, (n, b) in exp_unknown.items()}

    msgs = read_topic(spark, source, "airports")
    groups = {}
    for _, rec in _records_in_time_order(sf, "airport_messages"):
        name = rec.get("name")
        name = name if name is None or isinstance(name, str) else json.dumps(name)
        g = groups.setdefault(name, {"ids": set(), "n": 0, "countries": set()})
        g["n"] += 1
        if rec.get("_id") is not None:
            g["ids"].add(str(rec["_id"]))
        if rec.get("country") is not None:
            g["countries"].add(rec["country"])
    exp_conf = {n: (len(g["ids"]), g["n"], len(g["countries"])) for n, g in groups.items() if len(g["ids"]) >= 2}
    got_conf = {r["name"]: (r["n_ids"], r["n_records"], r["n_countries"]) for r in feeds.name_conflicts(msgs).collect()}
    assert got_conf == exp_conf
