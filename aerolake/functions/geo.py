"""Spherical geometry as Spark column expressions.

Everything here is built from JVM-side functions, so it stays inside
whole-stage code generation; no Python runs on executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``2R*asin(sqrt(h))`` with ``h = sin^2(dlat/2) + cos(lat1)cos(lat2)sin^2(dlon/2)``.
    ``h`` is clamped to [0, 1] with ``when`` so rounding can never push
    ``asin`` out of its domain, while NULL and NaN inputs stay NULL and NaN
    (``least``/``greatest``, and a bare ``h > 1``, would turn NaN into 1) and
    so never pass a distance filter. Coordinates are not range-checked.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    s_lat = F.sin(F.radians(lat2 - lat1) / 2)
    s_lon = F.sin(F.radians(lon2 - lon1) / 2)
    h = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lon * s_lon
    # Spark orders NaN above every number, so NaN is passed through first.
    h = F.when(F.isnan(h), h).when(h < 0, F.lit(0.0)).when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def is_usable(*cols) -> Column:
    """True when every value is neither NULL nor NaN."""
    cond = F.lit(True)
    for c in map(_col, cols):
        cond = cond & c.isNotNull() & ~F.isnan(c)
    return cond


def is_finite(*cols) -> Column:
    """True when every value is a finite number."""
    cond = is_usable(*cols)
    for c in map(_col, cols):
        cond = cond & (F.abs(c) != F.lit(float("inf")))
    return cond


def on_globe(lat, lon) -> Column:
    """True for a finite point with latitude in [-90, 90] and longitude in [-180, 180]."""
    lat, lon = _col(lat), _col(lon)
    return is_usable(lat, lon) & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_radius(radius_km: float) -> float:
    """Straight-line distance through the unit sphere equal to an arc of ``radius_km``.

    Radii beyond half the circumference are capped, giving the diameter 2.
    """
    arc = min(radius_km, math.pi * EARTH_RADIUS_KM) / EARTH_RADIUS_KM
    return 2.0 * math.sin(arc / 2.0)


def first_vertex(geometry) -> Column:
    """First position of a GeoJSON geometry as ``struct<lon double, lat double>``.

    ``geometry`` is JSON text. From ``coordinates`` the first element is
    followed while it is an array of arrays; in the first array of numbers,
    element 0 is the longitude and element 1 the latitude (exponents allowed,
    an altitude ignored). Missing, empty or malformed geometry gives NULLs.
    The four GeoJSON nesting depths are tried deepest first.
    """
    g = F.try_parse_json(_col(geometry))
    position = F.coalesce(
        *[
            F.try_variant_get(g, path, "array<double>")
            for path in (
                "$.coordinates[0][0][0]",
                "$.coordinates[0][0]",
                "$.coordinates[0]",
                "$.coordinates",
            )
        ]
    )
    return F.struct(
        F.get(position, 0).alias("lon"),
        F.get(position, 1).alias("lat"),
    )


def geometry_parts(geometry) -> tuple[Column, Column]:
    """(GeoJSON type text, ``coordinates`` variant) of a geometry given as JSON text."""
    g = F.try_parse_json(_col(geometry))
    return F.try_variant_get(g, "$.type", "string"), F.try_variant_get(g, "$.coordinates", "variant")


def _depth(coords: Column) -> Column:
    """Array nesting depth at the start of ``coordinates`` (1 for a position)."""
    return F.length(F.regexp_extract(F.to_json(coords), r"^(\[*)", 1))


def positions(geometry) -> Column:
    """All positions of a geometry as ``array<array<double>>`` (at least two numbers each)."""
    _, coords = geometry_parts(geometry)
    depth = _depth(coords)
    d1 = F.array(F.try_variant_get(coords, "$", "array<double>"))
    d2 = F.try_variant_get(coords, "$", "array<array<double>>")
    d3 = F.flatten(F.try_variant_get(coords, "$", "array<array<array<double>>>"))
    d4 = F.flatten(F.flatten(F.try_variant_get(coords, "$", "array<array<array<array<double>>>>")))
    pos = F.when(depth == 1, d1).when(depth == 2, d2).when(depth == 3, d3).when(depth == 4, d4)
    return F.filter(pos, lambda p: (F.size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull())


def polygons(geometry) -> Column:
    """Rings of a Polygon or MultiPolygon as ``array<array<array<array<double>>>>``.

    One element per polygon, each a list of rings (outline first, then
    holes), each a list of positions. NULL for other geometry types.
    """
    gtype, coords = geometry_parts(geometry)
    return (
        F.when(gtype == "Polygon", F.array(F.try_variant_get(coords, "$", "array<array<array<double>>>")))
        .when(gtype == "MultiPolygon", F.try_variant_get(coords, "$", "array<array<array<array<double>>>>"))
    )


def segment_distance_km(lon, lat, ax, ay, bx, by) -> Column:
    """Great-circle distance in km from a point to a straight lon/lat segment.

    The closest point of the segment is found in a local plane around the
    point (longitude scaled by the cosine of its latitude) and measured with
    the haversine formula; both end points are measured too.
    """
    px, py, ax, ay, bx, by = map(_col, (lon, lat, ax, ay, bx, by))
    # The segment is moved by the whole turn, if any, that brings its range of longitudes closest to the point.
    low, high = F.least(ax, bx), F.greatest(ax, bx)
    gap, west, east = (F.greatest(low + t - px, px - high - t, F.lit(0.0)) for t in (0, -360, 360))
    turn = F.when(gap <= F.least(west, east), 0).when(west < east, -360).otherwise(360)
    ax, bx = ax + turn, bx + turn
    k = F.cos(F.radians(py))
    dx, dy = (bx - ax) * k, by - ay
    wx, wy = (px - ax) * k, py - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, (wx * dx + wy * dy) / len2).otherwise(0.0)
    t = F.when(t < 0, 0.0).when(t > 1, 1.0).otherwise(t)
    qx, qy = ax + t * (bx - ax), ay + t * (by - ay)
    return F.least(haversine_km(py, px, qy, qx), haversine_km(py, px, ay, ax), haversine_km(py, px, by, bx))
