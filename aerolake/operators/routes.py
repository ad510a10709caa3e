"""Points near great-circle routes.

A route is a list of positions joined by great-circle arcs, its legs. Marks are set along each leg, close
enough that every point near the leg is near a mark. Space is cut into cubes; a leg is listed in the cubes that its
marks reach, a point in its own. Legs and points of a cube are compared there. All of it works on unit vectors, so poles and
the antimeridian need no care.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, haversine_km, on_globe, unit_vector
from aerolake.functions.records import bind
from aerolake.operators.radius_join import cube_side, split_hot_cubes
from aerolake.session import stored

#: A longer leg has no clear shorter way round.
LONGEST_LEG_KM = 20_000.0

#: Legs this many km apart or less from a point are equally near.
TIE_KM = 1e-6

#: Side of a cube, as a multiple of how far marks reach: longer ones hold fewer copies of legs, but more points far from them.
CUBE_REACHES = 8

CUBE = ("_cx", "_cy", "_cz")


def route_legs(routes: DataFrame, key: str, waypoints: str = "waypoints") -> DataFrame:
    """``(key, leg, a, b, length_km, start_km)``: the legs of each route; ``start_km`` is how far along the route it begins.

    ``waypoints`` is a list of ``struct<lat, lon>``; elements that are no position on the globe are skipped. Routes with fewer
    than two positions, or with a leg over ``LONGEST_LEG_KM``, are left out.
    """
    points = routes.select(key, F.filter(waypoints, lambda w: w.isNotNull() & on_globe(w["lat"], w["lon"])).alias("p")).where(F.size("p") > 1)

    def leg(k: Column) -> Column:
        a, b = F.get("p", k), F.get("p", k + 1)
        return F.struct(k.alias("leg"), a.alias("a"), b.alias("b"), haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]).alias("length_km"))

    legs = points.select(key, F.transform(F.sequence(F.lit(0), F.size("p") - 2), leg).alias("legs"))
    legs = legs.where(~F.exists("legs", lambda g: g["length_km"] > LONGEST_LEG_KM))
    before = F.aggregate(F.slice("legs", F.lit(1), F.col("g.leg")), F.lit(0.0), lambda total, g: total + g["length_km"])
    return legs.select(key, "legs", F.explode("legs").alias("g")).select(key, "g.*", before.alias("start_km"))


def _dot(a: Column, b: Column) -> Column:
    return sum((F.get(a, k) * F.get(b, k) for k in (1, 2)), F.get(a, 0) * F.get(b, 0))


def _cross(a: Column, b: Column) -> Column:
    return F.array(*[F.get(a, i) * F.get(b, j) - F.get(a, j) * F.get(b, i) for i, j in ((1, 2), (2, 0), (0, 1))])


def _scaled(a: Column) -> Column:
    """``a`` with length 1; NULL where it has none."""
    return bind(F.sqrt(_dot(a, a)), lambda size: F.when(size > 0, F.transform(a, lambda c: c / size)))


def _arc_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two unit vectors, exact for close ones."""
    chord = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord) / 2, F.lit(1.0)))


def _with_directions(legs: DataFrame) -> DataFrame:
    """Add each leg's ends as unit vectors ``va`` and ``vb``, its direction at the start ``way``, and the pole of its circle."""
    ends = {f"v{end}": F.array(*unit_vector(f"{end}.lat", f"{end}.lon")) for end in "ab"}

    def directed(v: Column) -> Column:
        pole = _cross(v["va"], F.zip_with(v["vb"], v["va"], lambda b, a: b - a))
        return bind(bind(pole, _scaled), lambda n: F.struct(v["va"].alias("va"), v["vb"].alias("vb"), n.alias("pole"), _cross(n, v["va"]).alias("way")))

    return legs.withColumn("v", bind(F.struct(*[c.alias(name) for name, c in ends.items()]), directed)).select(*legs.columns, "v.*")


def _in_cubes(legs: DataFrame, spacing_km: float, chord: float, side: float) -> DataFrame:
    """Each leg once for every cube that comes within ``chord`` of its marks, which lie at most ``spacing_km`` apart.

    A mark adds only the cubes that the mark before it did not reach. A leg that comes back to a cube is there again.
    """
    steps = F.greatest(F.ceil(F.col("length_km") / spacing_km), F.lit(1)).cast("int")
    marked = legs.withColumn("_steps", steps).withColumn("_mark", F.explode(F.sequence(F.lit(0), "_steps")))

    def cube(axis: int, mark: Column, aside: float) -> Column:
        angle = mark / F.col("_steps") * F.col("length_km") / EARTH_RADIUS_KM
        # Equal ends have no direction between them.
        place = F.cos(angle) * F.get("va", axis) + F.sin(angle) * F.coalesce(F.get("way", axis), F.lit(0.0))
        return F.floor((place + aside) / side)

    mark = F.col("_mark")
    bounds = {f"_{name}{axis}": cube(axis, m, aside) for axis in range(3) for name, m, aside in (
        ("low", mark, -chord), ("high", mark, chord), ("from", mark - 1, -chord), ("to", mark - 1, chord))}
    found = marked.select("*", *[c.alias(name) for name, c in bounds.items()])
    for axis, name in enumerate(CUBE):
        found = found.withColumn(name, F.explode(F.sequence(f"_low{axis}", f"_high{axis}")))
    known = F.col("_mark") > 0
    for axis, name in enumerate(CUBE):
        known = known & F.col(name).between(F.col(f"_from{axis}"), F.col(f"_to{axis}"))
    return found.where(~known).select(*legs.columns, *CUBE)


def points_near_routes(legs: DataFrame, points: DataFrame, key: str, point: tuple[str, str], radius_km: float, columns: Sequence[str]) -> DataFrame:
    """``(key, *columns, distance_km, along_km)`` of every point less than ``radius_km`` from a route of :func:`route_legs`.

    A point passed several times is given once, at the first of the legs that come nearest. All legs near a point are in
    its cube, so they are compared there and pairs are never shuffled.
    """
    legs = stored(_with_directions(legs), "legs")
    x, y, z = unit_vector(*point)
    points = points.where(on_globe(*point)).select(*columns, F.array(x, y, z).alias("vp"), F.monotonically_increasing_id().alias("_point"))
    spacing = 2 * radius_km
    chord, _ = cube_side(math.hypot(radius_km, spacing / 2) * (1 + 1e-6))
    side = CUBE_REACHES * chord
    left = _in_cubes(legs, spacing, chord, side)
    right = points.select("*", *[F.floor(F.get("vp", axis) / side).alias(name) for axis, name in enumerate(CUBE)])
    left, right = split_hot_cubes(left, right, together=[key])
    v = {name: F.col(name) for name in ("va", "vb", "vp", "pole", "way")}

    def nearest(foot: Column) -> Column:
        """The place on the leg nearest to the point, whose foot on the leg's circle is so far from the start."""
        beside = F.struct((F.asin(F.abs(_dot(v["vp"], v["pole"]))) * EARTH_RADIUS_KM).alias("km"), foot.alias("along"))
        start = F.struct(_arc_km(v["vp"], v["va"]).alias("km"), F.lit(0.0).alias("along"))
        end = F.struct(_arc_km(v["vp"], v["vb"]).alias("km"), F.col("length_km").alias("along"))
        return F.when(foot.between(0.0, F.col("length_km")), beside).otherwise(F.least(start, end))

    # Few points of a cube are near the leg's circle. Those of very short legs are not exact enough to tell.
    aside = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi / 2)) * (1 + 1e-6)
    pairs = left.hint("merge").join(right, [*CUBE, "_lb", "_rb"]).where((F.col("length_km") < 1) | (F.abs(_dot(v["vp"], v["pole"])) <= aside))
    place = bind(F.atan2(_dot(v["vp"], v["way"]), _dot(v["vp"], v["va"])) * EARTH_RADIUS_KM, nearest)
    # Emitted by a generator, so that the filter does not compute the place again.
    passes = pairs.select(*CUBE, "_lb", "_rb", key, "_point", *columns, "leg", "start_km", F.inline(F.array(place)))
    passes = passes.where(F.col("km") < radius_km + TIE_KM)
    # A route has few legs near one point. The cube comes first in the key, as the pairs lie together by cube.
    passes = passes.groupBy(*CUBE, "_lb", "_rb", key, "_point", *columns).agg(
        F.min("km").alias("distance_km"),
        F.array_sort(F.collect_list(F.struct("leg", "km", (F.col("start_km") + F.col("along")).alias("along")))).alias("passes"),
    )
    first = F.get(F.filter("passes", lambda q: q["km"] <= F.col("distance_km") + TIE_KM), 0)
    return passes.where(F.col("distance_km") < radius_km).select(key, *columns, "distance_km", first["along"].alias("along_km"))
