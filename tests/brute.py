"""Plain-Python statements of the layer rules, used as test oracles.

They read the Parquet message logs with pyarrow, walk records with the
``json`` module and compare points with numpy, without Spark.
"""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pyarrow.parquet as pq

_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?$")


def sql_double(text):
    """A SQL text-to-double cast: trimmed, exponent, NaN and Infinity allowed, else None."""
    if text is None:
        return None
    t = text.strip()
    if t in ("NaN",):
        return math.nan
    if t in ("Infinity", "+Infinity", "inf", "+inf"):
        return math.inf
    if t in ("-Infinity", "-inf"):
        return -math.inf
    if _NUM.match(t):
        return float(t.rstrip("dDfF"))
    return None


def as_double(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return sql_double(v)
    return None


def messages(sf_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{table}.parquet").to_pylist()


def raw_rows(msgs: list[dict]) -> dict:
    """bytes -> (partition, offset) of first arrival."""
    first: dict = {}
    for m in msgs:
        k = m["value"]
        pos = (m["partition"], m["offset"])
        if k not in first or pos < first[k]:
            first[k] = pos
    return first


def records_of(text):
    try:
        v = json.loads(text)
    except Exception:
        return []
    if isinstance(v, dict):
        return [(0, v)]
    if isinstance(v, list):
        return [(i, e) for i, e in enumerate(v) if isinstance(e, dict)]
    return []


def first_per_name(raw: dict) -> dict:
    """name -> record, first by (partition, offset, pos)."""
    best: dict = {}
    for body, (p, o) in raw.items():
        if body is None:
            continue
        try:
            text = body.decode("utf-8")
        except UnicodeDecodeError:
            continue
        for pos, rec in records_of(text):
            name = rec.get("name")
            if name is not None and not isinstance(name, str):
                name = json.dumps(name)
            key = (p, o, pos)
            if name not in best or key < best[name][0]:
                best[name] = (key, rec)
    return {n: r for n, (_, r) in best.items()}


def haversine(lat1, lon1, lat2, lon2):
    r = np.radians
    s1 = np.sin(r(lat2 - lat1) / 2)
    s2 = np.sin(r(lon2 - lon1) / 2)
    h = s1 * s1 + np.cos(r(lat1)) * np.cos(r(lat2)) * s2 * s2
    h = np.clip(h, 0.0, 1.0)
    return 2 * 6371.0 * np.arcsin(np.sqrt(h))


def pairs_within(left: list[tuple], right: list[tuple], radius: float) -> set:
    """{(left key, right key, rounded distance)} for points (key, lat, lon) strictly under radius."""
    left = [x for x in left if x[1] is not None and x[2] is not None and not math.isnan(x[1]) and not math.isnan(x[2])]
    right = [x for x in right if x[1] is not None and x[2] is not None and not math.isnan(x[1]) and not math.isnan(x[2])]
    if not left or not right:
        return set()
    rl = np.array([[x[1], x[2]] for x in right], dtype=float)
    out = set()
    for key, lat, lon in left:
        d = haversine(lat, lon, rl[:, 0], rl[:, 1])
        for j in np.nonzero(d < radius)[0]:
            out.add((key, right[j][0], round(float(d[j]), 6)))
    return out
