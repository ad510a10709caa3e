"""Areas with a vertical range that share space with each other.

Areas meet in cells of a grid whose side is at least their size, so each is in at most four cells of its own
grid, and once more in the coarser grids of larger areas. The areas of a cell are compared together, and each pair in one
cell only, so pairs are never shuffled.

Most pairs are decided for many at a time: areas do not overlap if a straight line parts them, and they do if a
small disc lies inside both. Only for the others is the shared area measured. Between two neighbouring
heights at which edges end or cross, no edges cross, so what the areas share there is as large as
its length halfway up times the height.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.operators.polygons import PRODUCTS, arrays, contains, part_edges, polygon_table, ring_numbers
from aerolake.operators.radius_join import split_hot_cubes
from aerolake.session import stored

#: Shared areas below this many square degrees come from rounding along common borders.
LEAST_AREA = 5e-10

#: Radius in degrees of a disc that is larger than that.
DISC = 2e-5

#: Cells of the tables that one comparison holds at a time.
CELLS = 1 << 20

#: Areas of each side that are compared together, about; more crowded cells are split.
GROUP = 512

#: The coarsest grid; a grid's cells are four times as wide as those of the one before, from one degree on.
COARSEST = 5

#: What lies farther off the globe than so many degrees shares the outermost cell.
FARTHEST = 400.0

#: Directions, as columns, along which the extents of areas are compared; the first two are the axes.
DIRECTIONS = np.array([(1, 0), (0, 1), (1, 1), (1, -1), (2, 1), (1, 2), (2, -1), (1, -2)], dtype=float).T

#: Points tried as centres of discs inside an area.
CENTRES = 17


def _breaks(slope: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Heights at which edges end or cross. An edge runs through ``slope * y + start`` from ``low`` to ``high``."""
    found, step = [low, high], max(1, CELLS // len(low))
    for k in range(0, len(low), step):
        part = slice(k, k + step)
        with np.errstate(divide="ignore", invalid="ignore"):
            y = (start - start[part, None]) / (slope[part, None] - slope)
        found.append(y[(y > np.maximum(low, low[part, None])) & (y < np.minimum(high, high[part, None]))])
    return np.concatenate(found)


def shared_area(a: np.ndarray, b: np.ndarray, bottom: float, top: float, enough: float = np.inf) -> float:
    """Square degrees between two latitudes that lie inside both polygons; counting stops above ``enough``.

    A polygon is an array of edges ``(part, ring, ax, ay, bx, by)``. A point is inside if it
    lies in the outline (ring 0) of a part and in none of its holes, each by the even-odd rule.
    """
    a, b = (e[e[:, 3] != e[:, 5]] for e in (a, b))
    if not len(a) or not len(b):
        return 0.0
    (rings_a, ring_a), (rings_b, ring_b) = ring_numbers(a), ring_numbers(b)
    ring = np.concatenate((ring_a, ring_b + len(rings_a)))
    edges, rings = np.concatenate((a, b)), np.concatenate((rings_a, rings_b))
    polygon = np.repeat((0, 1), (len(rings_a), len(rings_b)))
    ax, ay, bx, by = edges[:, 2:].T
    slope = (bx - ax) / (by - ay)
    low, high = np.minimum(ay, by), np.maximum(ay, by)
    heights = np.unique(np.clip(_breaks(slope, ax - slope * ay, low, high), bottom, top))
    middles, sizes, area = (heights[1:] + heights[:-1]) / 2, np.diff(heights), 0.0
    step = max(1, min(CELLS // (len(edges) * len(rings)), len(middles) if enough == np.inf else 32))
    for y, size in ((middles[k : k + step, None], sizes[k : k + step]) for k in range(0, len(middles), step)):
        x = np.where((low < y) & (y < high), ax + (y - ay) * slope, np.inf)
        order = np.argsort(x, axis=1)
        x = np.take_along_axis(x, order, axis=1)
        # Whether the line is inside each ring after each crossing.
        inside = np.cumsum(ring[order][:, :, None] == np.arange(len(rings)), axis=1) % 2 == 1
        both = inside.all(axis=2) if len(rings) == 2 and not rings[:, 1].any() else np.ones(x.shape, dtype=bool)
        for which in (0, 1) if len(rings) > 2 or rings[:, 1].any() else ():
            within = np.zeros(x.shape, dtype=bool)
            for part in set(rings[polygon == which, 0]):
                mine = (polygon == which) & (rings[:, 0] == part)
                outline, holes = mine & (rings[:, 1] == 0), mine & (rings[:, 1] > 0)
                within |= inside[:, :, outline].any(axis=2) & ~inside[:, :, holes].any(axis=2)
            both &= within
        with np.errstate(invalid="ignore"):
            length = np.where(both[:, :-1] & np.isfinite(x[:, 1:]), x[:, 1:] - x[:, :-1], 0).sum(axis=1)
        area += float(length @ size)
        if area > enough:
            break
    return area


def _extents(edges: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest place of each area along each of the ``DIRECTIONS``."""
    flat, starts = np.concatenate(edges), np.cumsum([0, *map(len, edges[:-1])])
    a, b = flat[:, 2:4] @ DIRECTIONS, flat[:, 4:6] @ DIRECTIONS
    return np.minimum.reduceat(np.minimum(a, b), starts), np.maximum.reduceat(np.maximum(a, b), starts)


def _holds_disc(x: np.ndarray, y: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether the disc around each point lies inside the area."""
    found = np.flatnonzero(contains(x, y, edges))
    ax, ay, bx, by = edges[:, 2:].T
    wide, high = bx - ax, by - ay
    size = np.maximum(wide * wide + high * high, 1e-300)
    out, step = np.zeros(len(x), dtype=bool), max(1, PRODUCTS // len(edges))
    for rows in (found[k : k + step] for k in range(0, len(found), step)):
        dx, dy = x[rows, None] - ax, y[rows, None] - ay
        t = np.clip((dx * wide + dy * high) / size, 0, 1)
        out[rows] = ((dx - t * wide) ** 2 + (dy - t * high) ** 2).min(axis=1) > DISC * DISC
    return out


def _centres(edges: np.ndarray) -> np.ndarray:
    """Points spread over an area whose discs lie inside it; NaN for those tried in vain."""
    corners = edges[:, 2:4]
    middle = corners.mean(axis=0)
    chosen = corners[np.linspace(0, len(corners), CENTRES - 1, endpoint=False).astype(int)]
    points = np.concatenate((middle[None], middle + 0.96 * (chosen - middle)))
    points[~_holds_disc(*points.T, edges)] = np.nan
    return points


def _apart(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> bool:
    """Whether two areas are surely apart: no edges meet, so each outline lies on one side of the other, and no corner lies inside."""
    (ax, ay, bx, by), (cx, cy, dx, dy) = (
        e[(np.maximum(e[:, 2:4], e[:, 4:]) >= low).all(axis=1) & (np.minimum(e[:, 2:4], e[:, 4:]) <= high).all(axis=1), 2:].T for e in (a, b)
    )
    ax, ay, bx, by = (v[:, None] for v in (ax, ay, bx, by))
    # On which side of an edge the ends of the other lie; rounding may hide that they touch.
    c, d = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax), (bx - ax) * (dy - ay) - (by - ay) * (dx - ax)
    e, f = (dx - cx) * (ay - cy) - (dy - cy) * (ax - cx), (dx - cx) * (by - cy) - (dy - cy) * (bx - cx)
    meet = (np.minimum(c, d) <= 1e-11) & (np.maximum(c, d) >= -1e-11) & (np.minimum(e, f) <= 1e-11) & (np.maximum(e, f) >= -1e-11)
    return not (meet.any() or contains(*a[:, 2:4].T, b).any() or contains(*b[:, 2:4].T, a).any())


def _share_disc(a: list[np.ndarray], b: list[np.ndarray], possible: np.ndarray) -> np.ndarray:
    """Which of the possible pairs share a disc around a centre of the second area."""
    out, wanted = np.zeros(possible.shape, dtype=bool), possible.any(axis=0)
    centres = np.array([_centres(e) if w else np.full((CENTRES, 2), np.nan) for e, w in zip(b, wanted)])
    for k, mine in enumerate(a):
        others = np.flatnonzero(possible[k])
        if len(others):
            out[k, others] = _holds_disc(*centres[others].reshape(-1, 2).T, mine).reshape(len(others), -1).any(axis=1)
    return out


def _overlaps(a: list[np.ndarray], b: list[np.ndarray], possible: np.ndarray) -> np.ndarray:
    """Which of the possible pairs overlap, as a table with a row for each of ``a`` and a column for each of ``b``."""
    (low_a, high_a), (low_b, high_b) = _extents(a), _extents(b)
    for k in range(DIRECTIONS.shape[1]):
        possible = possible & (np.maximum(low_a[:, k, None], low_b[:, k]) < np.minimum(high_a[:, k, None], high_b[:, k]))
    sure = _share_disc(a, b, possible)
    sure |= _share_disc(b, a, (possible & ~sure).T).T
    for i, j in np.argwhere(possible & ~sure):
        low, high = np.maximum(low_a[i, :2], low_b[j, :2]), np.minimum(high_a[i, :2], high_b[j, :2])
        if not _apart(a[i], b[j], low, high):
            # Edges above, below and east of what the boxes share do not matter there.
            near = [e[(np.maximum(e[:, 3], e[:, 5]) > low[1]) & (np.minimum(e[:, 3], e[:, 5]) < high[1]) & (np.minimum(e[:, 2], e[:, 4]) <= high[0])] for e in (a[i], b[j])]
            sure[i, j] = shared_area(*near, low[1], high[1], LEAST_AREA) > LEAST_AREA
    return sure


def _meet(left: pa.Table, right: pa.Table) -> pa.Table:
    """The overlapping pairs of a cell's own areas and all areas there."""
    first = second = np.zeros(0, dtype=np.int64)
    if len(left) and len(right):
        a, b = ({c: t[c].to_numpy() for c in ("_pid", "_level", "_low", "_high", "_west", "_south", "_east", "_north")} for t in (left, right))
        # Of areas of one grid both are on both sides.
        possible = (a["_level"][:, None] > b["_level"]) | ((a["_level"][:, None] == b["_level"]) & (a["_pid"][:, None] < b["_pid"]))
        for start, end, cell in (("_low", "_high", None), ("_west", "_east", "_cx"), ("_south", "_north", "_cy")):
            begin = np.maximum(a[start][:, None], b[start])
            possible &= begin < np.minimum(a[end][:, None], b[end])
            if cell:
                # A pair meets in every cell that both boxes cover; the one with the lower left corner of what they share counts.
                possible &= np.floor(np.clip(begin, -FARTHEST, FARTHEST) / 4.0 ** left["_cz"][0].as_py()) == left[cell][0].as_py()
        rows, columns = (np.flatnonzero(possible.any(axis=k)) for k in (1, 0))
        if len(rows):
            found = _overlaps(arrays(left["edges"].take(pa.array(rows)), 6), arrays(right["edges"].take(pa.array(columns)), 6), possible[np.ix_(rows, columns)])
            first, second = (chosen[k] for chosen, k in zip((rows, columns), np.nonzero(found)))
    values = [t[c].take(pa.array(chosen)) for t, chosen in ((left, first), (right, second)) for c in ("_key", "_low", "_high")]
    return pa.table(values, names=["key_a", "low_a", "high_a", "key_b", "low_b", "high_b"])


def _in_cells(areas: DataFrame) -> DataFrame:
    """Areas once for each cell of the grid ``_cz`` that their box covers."""

    def cell(degrees: str) -> Column:
        return F.floor(F.greatest(F.least(degrees, F.lit(FARTHEST)), F.lit(-FARTHEST)) / F.pow(F.lit(4.0), "_cz"))

    wide = areas.withColumn("_cx", F.explode(F.sequence(cell("_west"), cell("_east"))))
    return wide.withColumn("_cy", F.explode(F.sequence(cell("_south"), cell("_north"))))


def overlapping_areas(areas: DataFrame, key: str, low: str, high: str, geometry: str = "geometry") -> DataFrame:
    """``(key_a, key_b, low, high)``: pairs of areas that share a region of positive size and a vertical range.

    ``geometry`` is GeoJSON text; only polygons count, with straight edges between longitudes and latitudes.
    ``key`` must be unique and not NULL; each pair is given once, with ``key_a < key_b``, and with the range
    that both have. Areas that only touch do not overlap, nor does one inside a hole of the other.
    """
    table = polygon_table(areas.where(F.col(key).isNotNull() & (F.col(low) < F.col(high))), key, geometry, [F.col(low).alias("_low"), F.col(high).alias("_high")])
    table = stored(table.withColumn("_pid", F.monotonically_increasing_id()), "areas")
    edge = F.array(*[F.col(c).cast("double") for c in ("_part", "_ring", "ax", "ay", "bx", "by")])
    shapes = part_edges(table).groupBy("_pid").agg(
        F.flatten(F.collect_list(edge)).alias("edges"),
        F.min(F.least("ax", "bx")).alias("_west"), F.max(F.greatest("ax", "bx")).alias("_east"),
        F.min(F.least("ay", "by")).alias("_south"), F.max(F.greatest("ay", "by")).alias("_north"),
    )
    size = F.least(F.greatest(F.col("_east") - F.col("_west"), F.col("_north") - F.col("_south"), F.lit(1.0)), F.lit(4.0**COARSEST))
    level = F.least(F.ceil(F.log(4.0, size)), F.lit(COARSEST)).cast("int")
    shapes = stored(shapes.hint("merge").join(table.select("_pid", "_key", "_low", "_high"), "_pid").withColumn("_level", level), "shapes")
    own = _in_cells(shapes.withColumn("_cz", F.col("_level")))
    every = _in_cells(shapes.toDF(*shapes.columns).withColumn("_cz", F.explode(F.sequence(F.col("_level"), F.lit(COARSEST)))))
    # The grids have a fixed number of cells.
    cells = ["_cx", "_cy", "_cz"]
    every = every.join(F.broadcast(own.select(*cells).distinct()), cells, "left_semi")
    left, right = split_hot_cubes(own, every, GROUP)
    keys = [*cells, "_lb", "_rb"]
    kind = dict(table.dtypes)["_key"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_meet, f"key_a {kind}, low_a double, high_a double, key_b {kind}, low_b double, high_b double")
    return found.where(F.col("key_a") != F.col("key_b")).select(
        F.least("key_a", "key_b").alias("key_a"), F.greatest("key_a", "key_b").alias("key_b"),
        F.greatest("low_a", "low_b").alias("low"), F.least("high_a", "high_b").alias("high"),
    )
