"""Great-circle radius join without comparing every pair.

Points are mapped to unit vectors in 3-D and bucketed into cubes whose side
is twice the chord of the radius. Each right-hand point gets its one cube;
each left-hand point is copied to the (at most eight) cubes its chord ball
can reach. An equi-join on the three cube indices yields the candidate pairs,
and a chord test on the unit vectors keeps the true ones. A pair meets in exactly
one cube (the right point's), so no distinct is needed and repeated input
rows keep their multiplicity. There are no special cases at the poles or the
antimeridian.

In large joins, dense cubes are split into blocks of bounded size on both sides, and each pair of
blocks is a join key of its own, so a crowded area is spread over many tasks.
The equi-join is a shuffle join where both sides have many points. Spark would
choose by the size of compressed files, which can be a hundredth of what a
broadcast holds in the driver's memory. With few points on one side, Spark chooses.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, chord_for_radius, haversine_km, is_usable, unit_vector

#: Relative padding of the chord so rounding cannot lose a pair on a cube face.
CHORD_PAD = 1e-9

#: Points of one side that a join key holds, about; denser cubes are split.
CUBE_ROWS = 4096

#: Joins with fewer pairs in all than this many full cubes are not searched for dense ones, which costs more
#: than it saves there.
SMALL_JOIN = 64

#: Points of the smaller side above which it is never broadcast.
BROADCAST_POINTS = 50_000

_AXES = ("_cx", "_cy", "_cz")
_BLOCKS = ("_lb", "_rb")

#: Longest great-circle distance on the sphere, in km.
EARTH_HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM


def cube_side(radius_km: float) -> tuple[float, float]:
    """(padded chord, cube side) for a radius in km."""
    if not radius_km > 0:
        raise ValueError("radius must be positive")
    c = chord_for_radius(radius_km) * (1 + CHORD_PAD)
    return c, 2 * c


def _with_vector(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    """Add the point's unit vector as ``<prefix>x``, ``<prefix>y``, ``<prefix>z``."""
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.select("*", x.alias(f"{prefix}x"), y.alias(f"{prefix}y"), z.alias(f"{prefix}z"))


def home_cube(df: DataFrame, prefix: str, side: float) -> DataFrame:
    """Add the cube key of each point (one row per point)."""
    return df.select("*", *[F.floor(F.col(f"{prefix}{v}") / side).alias(a) for v, a in zip("xyz", _AXES)])


def reach_cubes(df: DataFrame, prefix: str, chord: float, side: float) -> DataFrame:
    """Copy each point to every cube its chord ball reaches (at most eight)."""
    out = df
    for v, a in zip("xyz", _AXES):
        c = F.col(f"{prefix}{v}")
        out = out.withColumn(a, F.explode(F.sequence(F.floor((c - chord) / side), F.floor((c + chord) / side))))
    return out


def split_hot_cubes(left: DataFrame, right: DataFrame, rows: int | tuple[int, int] = CUBE_ROWS, together: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Deal the points of dense cubes into blocks, so that no join key holds more than about ``rows`` of a side (or of each side).

    Both sides get the key columns ``_lb`` and ``_rb``, a block of the left and one of the
    right side. A point is copied once per block of the other side, so every pair of a cube still
    meets exactly once. Points of other cubes are in block 0 and not copied. Left rows that are equal in the columns
    ``together`` share a block.
    """
    one, none = F.lit(1), F.lit(0)
    most = dict(zip(("_nl", "_nr"), rows if isinstance(rows, tuple) else (rows, rows)))
    counts = left.select(*_AXES, one.alias("_nl"), none.alias("_nr")).unionByName(right.select(*_AXES, none.alias("_nl"), one.alias("_nr")))
    counts = counts.groupBy(*_AXES).agg(*[F.ceil(F.sum(n) / size).cast("int").alias(n) for n, size in most.items()])
    hot = counts.where((F.col("_nl") > 0) & (F.col("_nr") > 0) & (F.col("_nl") + F.col("_nr") > 2))

    def deal(side: DataFrame, own: str, other: str) -> DataFrame:
        hashed = [f"`{f.name}`" for f in side.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
        # A dense cube stands for thousands of points, so there are few of them.
        dealt = side.withColumn("_row", F.xxhash64(*(together if together and own == "l" else hashed))).join(F.broadcast(hot), list(_AXES), "left")
        mine = F.pmod("_row", F.coalesce(f"_n{own}", F.lit(1))).cast("int")
        copies = F.sequence(F.lit(0), F.coalesce(f"_n{other}", F.lit(1)) - 1)
        return dealt.withColumns({f"_{own}b": mine, f"_{other}b": F.explode(copies)}).drop("_row", "_nl", "_nr")

    return deal(left, "l", "r"), deal(right, "r", "l")


def within_chord(radius_km: float) -> Column:
    """The pair test ``distance < radius_km`` on the two points' unit vectors.

    The great-circle distance grows with the chord, so comparing the squared
    chord with the radius's squared chord decides the same pairs as the
    haversine filter, up to about 1e-11 km of rounding at the bound, using
    six products instead of a dozen trigonometric calls; the haversine is
    then computed only for the pairs kept.
    """
    if radius_km > EARTH_HALF_CIRCUMFERENCE_KM:
        return F.lit(True)
    c = chord_for_radius(radius_km)
    d2 = sum(((F.col(f"_l{v}") - F.col(f"_r{v}")) ** 2 for v in "xyz"), F.lit(0.0))
    return d2 < F.lit(c * c)


def radius_join(
    left: DataFrame,
    right: DataFrame,
    left_point: tuple[str, str],
    right_point: tuple[str, str],
    radius_km: float,
    left_cols: Sequence[str | Column],
    right_cols: Sequence[str | Column],
    strategy: str = "grid",
    distance_col: str = "distance_km",
    cube_rows: int = CUBE_ROWS,
) -> DataFrame:
    """Every (left, right) pair strictly closer than ``radius_km``, with the distance.

    ``left_point``/``right_point`` name the latitude and longitude columns in
    degrees. Rows with a NULL or NaN coordinate never match. ``left_cols`` and
    ``right_cols`` are the output columns, taken from each side. Put the
    smaller input on the left: it is the side that is copied to up to eight
    cubes. Cubes with over ``cube_rows`` points of a side are split, unless both inputs together
    are small; to know that, their rows are counted, which is cheap for stored tables.
    ``strategy="cross"`` compares every pair instead, for comparison.
    """
    chord, side = cube_side(radius_km)
    lsel = [F.col(c) if isinstance(c, str) else c for c in left_cols]
    rsel = [F.col(c) if isinstance(c, str) else c for c in right_cols]
    lp = left.where(is_usable(*left_point)).select(
        *lsel, F.col(left_point[0]).alias("_llat"), F.col(left_point[1]).alias("_llon")
    )
    rp = right.where(is_usable(*right_point)).select(
        *rsel, F.col(right_point[0]).alias("_rlat"), F.col(right_point[1]).alias("_rlon")
    )
    lp = _with_vector(lp, "_llat", "_llon", "_l")
    rp = _with_vector(rp, "_rlat", "_rlon", "_r")
    if strategy == "cross":
        pairs = lp.crossJoin(rp)
    elif strategy == "grid":
        lp, rp, keys = reach_cubes(lp, "_l", chord, side), home_cube(rp, "_r", side), list(_AXES)
        points = left.count(), right.count()
        if points[0] * points[1] > SMALL_JOIN * cube_rows**2:
            (lp, rp), keys = split_hot_cubes(lp, rp, cube_rows), [*_AXES, *_BLOCKS]
        pairs = (lp.hint("merge") if min(points) > BROADCAST_POINTS else lp).join(rp, keys)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    helpers = set(_AXES) | set(_BLOCKS) | {"_llat", "_llon", "_rlat", "_rlon", "_lx", "_ly", "_lz", "_rx", "_ry", "_rz"}
    names = [n for n in pairs.columns if n not in helpers]
    kept = pairs.where(within_chord(radius_km))
    d = haversine_km("_llat", "_llon", "_rlat", "_rlon")
    return kept.select(*names, d.alias(distance_col))
