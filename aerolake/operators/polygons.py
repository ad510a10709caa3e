"""Point/polygon operators: containment and distance to an outline.

Points and polygons meet in one-degree cells. Each polygon is cut into pieces, one per cell,
which hold only the edges that decide about points of that cell, and each point is in its one cell. The points and
pieces of a cell are compared together, and what is found is returned with the columns of both, so pairs are
never shuffled. Cells without points get no pieces. Crowded cells are split into groups of bounded size; since a group's
rows are copied for each group of the other side, groups are large, and a pair leaves the comparison as two numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from aerolake.functions.geo import (
    EARTH_RADIUS_KM,
    is_usable,
    polygons,
)
from aerolake.operators.radius_join import split_hot_cubes
from aerolake.session import checkpoint_dir, stored

#: Degrees of latitude per km on the sphere.
DEG_PER_KM = 180.0 / (3.141592653589793 * EARTH_RADIUS_KM)

#: Points and polygon pieces that are compared together, about; more crowded cells are split.
GROUP_POINTS, GROUP_PIECES = 16384, 2048

#: Polygon pieces whose pairs are returned in one row.
ROW_PIECES = 64

#: Points times edges that one comparison holds at a time.
PRODUCTS = 1 << 17

#: Values this close to the greatest one count as equal to it.
TIE = 1e-6


def polygon_table(areas: DataFrame, key: str, geometry: str = "geometry", keep: Sequence = ()) -> DataFrame:
    """Areas with their rings (``polys``) and bounding box; non-polygons dropped.

    The geometry text is parsed once; the box comes from the parsed rings.
    The result is checkpointed, since both the cell list and the final test
    read it.
    """
    checkpoint_dir(areas.sparkSession)
    first = areas.select(F.col(key).alias("_key"), *keep, polygons(geometry).alias("polys"))
    kept = [c for c in first.columns if c not in ("_key", "polys")]
    pos = F.filter(
        F.flatten(F.flatten(F.col("polys"))),
        lambda p: (F.size(p) >= 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull(),
    )
    with_pos = first.where(F.col("polys").isNotNull()).select(
        "_key",
        *kept,
        "polys",
        F.transform(pos, lambda p: F.get(p, 0)).alias("_lons"),
        F.transform(pos, lambda p: F.get(p, 1)).alias("_lats"),
    )
    return (
        with_pos.where(F.size("_lons") > 0)
        .select(
            "_key",
            *kept,
            "polys",
            F.array_min("_lons").alias("min_lon"),
            F.array_max("_lons").alias("max_lon"),
            F.array_min("_lats").alias("min_lat"),
            F.array_max("_lats").alias("max_lat"),
        )
        .checkpoint()
    )


def _cells(polys: DataFrame, pad_km: float) -> DataFrame:
    """``(_key, _cx, _cy)`` for every one-degree cell a padded bounding box covers."""
    pad_lat = pad_km * DEG_PER_KM
    lo_lat = F.greatest(F.col("min_lat") - pad_lat, F.lit(-90.0))
    hi_lat = F.least(F.col("max_lat") + pad_lat, F.lit(90.0))
    widest = F.greatest(F.abs(lo_lat), F.abs(hi_lat))
    cosw = F.cos(F.radians(widest))
    pad_lon = F.when(cosw > 1e-6, F.lit(pad_lat) / cosw).otherwise(F.lit(360.0))
    pad_lon = F.when(F.lit(pad_km) > 0, pad_lon).otherwise(F.lit(0.0))
    # Cells go round the globe; boxes entirely off it get none.
    lo_lon = F.greatest(F.col("min_lon"), F.lit(-180.0)) - pad_lon
    hi_lon = F.least(F.col("max_lon"), F.lit(180.0)) + pad_lon
    on_globe = (F.col("min_lon") <= 180) & (F.col("max_lon") >= -180)
    some = F.array_distinct(F.transform(F.sequence(F.floor(lo_lon), F.floor(hi_lon)), _around))
    every = F.sequence(F.lit(-180).cast("long"), F.lit(179).cast("long"))
    lon_cells = F.when(on_globe & (hi_lon - lo_lon < 359), some).when(on_globe, every)
    lat_cells = F.when(lo_lat <= hi_lat, F.sequence(F.floor(lo_lat), F.floor(hi_lat)))
    return polys.select("_key", F.explode(lon_cells).alias("_cx"), lat_cells.alias("_lat_cells")).select(
        "_key", "_cx", F.explode("_lat_cells").alias("_cy")
    )


def _around(cell: Column) -> Column:
    """A longitude cell as one of -180 to 179."""
    return F.pmod(cell + 180, F.lit(360)) - 180


def _point_cell(points: DataFrame, lat: str, lon: str) -> DataFrame:
    """Points on the globe with their one-degree cell."""
    on_globe = points.where(F.col(lon).between(-180, 180))
    return on_globe.withColumn("_cx", _around(F.floor(F.col(lon)))).withColumn("_cy", F.floor(F.col(lat)))


def ring_numbers(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rings ``(part, ring)`` of edges that begin with these numbers, and the place of each edge's ring among them."""
    if not edges[:, :2].any():
        return np.zeros((min(len(edges), 1), 2)), np.zeros(len(edges), dtype=np.int64)
    rings, ring = np.unique(edges[:, :2], axis=0, return_inverse=True)
    return rings, ring.ravel()


def contains(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether each point is inside, given all edges ``(part, ring, ax, ay, bx, by)`` that a ray towards +x can cross.

    An odd count of crossings means inside a ring. A point is inside a part when it is inside the
    outline (ring 0) and in none of the holes.
    """
    ax, ay, bx, by = edges[:, 2:].T
    rings, ring = ring_numbers(edges)
    member = (ring[:, None] == np.arange(len(rings))).astype(np.float32)
    out, step = np.zeros(len(px), dtype=bool), max(1, PRODUCTS // max(len(edges), 1))
    for k in range(0, len(px), step):
        x, y = px[k : k + step, None], py[k : k + step, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            crosses = ((ay > y) != (by > y)) & (x < (bx - ax) * (y - ay) / (by - ay) + ax)
        odd = crosses.astype(np.float32) @ member % 2 == 1
        for part in np.unique(rings[:, 0]):
            mine = rings[:, 0] == part
            out[k : k + step] |= odd[:, mine & (rings[:, 1] == 0)].any(axis=1) & ~odd[:, mine & (rings[:, 1] > 0)].any(axis=1)
    return out


def _haversine(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """The squared sine of half the angle between points given in radians; it grows with their distance."""
    return np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2


def _outline_km(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Great-circle distance in km from each point to the nearest of the edges ``(ax, ay, bx, by)``, straight in longitude and latitude.

    The closest place of an edge is found in a local plane around the point (longitude scaled by the
    cosine of its latitude); both ends are measured too.
    """
    ends = np.unique(np.concatenate((edges[:, :2], edges[:, 2:])), axis=0)
    ex, ey = np.radians(ends).T
    out, step = np.zeros(len(px)), max(1, PRODUCTS // max(len(edges), 1))
    for k in range(0, len(px), step):
        x, y = px[k : k + step, None], py[k : k + step, None]
        ax, ay, bx, by = edges.T
        # An edge is moved by the whole turn, if any, that brings its range of longitudes closest to the point.
        gaps = [np.maximum(np.maximum(np.minimum(ax, bx) + t - x, x - np.maximum(ax, bx) - t), 0) for t in (0, -360, 360)]
        ax = ax + np.choose(np.argmin(gaps, axis=0), (0, -360, 360))
        wide, high, scale = edges[:, 2] - edges[:, 0], by - ay, np.cos(np.radians(y)) ** 2
        size = wide * wide * scale + high * high
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(size > 0, np.clip(((x - ax) * wide * scale + (y - ay) * high) / size, 0, 1), 0)
        x, y = np.radians(x), np.radians(y)
        least = np.minimum(_haversine(y, x, np.radians(ay + t * high), np.radians(ax + t * wide)).min(axis=1), _haversine(y, x, ey, ex).min(axis=1))
        out[k : k + step] = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(least, 0, 1)))
    return out


def _in_reach(px: np.ndarray, py: np.ndarray, edges: np.ndarray, radius_km: float) -> np.ndarray:
    """Whether each point lies in the box of the edges ``(ax, ay, bx, by)`` padded by the radius, round the antimeridian too."""
    pad = radius_km * 1.01 * DEG_PER_KM
    west, east = edges[:, ::2].min(), edges[:, ::2].max()
    south, north = edges[:, 1::2].min() - pad, edges[:, 1::2].max() + pad
    near = (py >= south) & (py <= north)
    widest = max(abs(south), abs(north))
    if widest < 85:
        # East or west of the middle, the shorter way.
        aside = np.abs((px - (west + east) / 2 + 180) % 360 - 180)
        near &= aside <= (east - west) / 2 + 1.1 * pad / np.cos(np.radians(widest))
    return near


def _first_inside(px: np.ndarray, py: np.ndarray, values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Of points ordered by descending value, the first one inside and those inside whose smaller values tie with it."""
    begin, size = 0, 64
    while begin < len(px):
        found = np.flatnonzero(contains(px[begin : begin + size], py[begin : begin + size], edges))
        if len(found):
            first = begin + found[0]
            rest = np.flatnonzero((values < values[first]) & (values >= values[first] - TIE))
            return np.concatenate(([first], rest[contains(px[rest], py[rest], edges)]))
        begin, size = begin + size, size * 4
    return np.zeros(0, np.int64)


def arrays(column: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """A column of number lists as one table of ``width`` columns per row."""
    cuts = np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())[:-1]
    flat = np.concatenate([np.zeros(0), *(c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks)])
    return [part.reshape(-1, width) for part in np.split(flat, cuts)]


def _pieces(ids: DataFrame, radius_km: float | None, cells: DataFrame) -> DataFrame:
    """Polygon rows with those of the ``cells`` that they reach, each with the ``edges`` for containment and the ``outline`` within ``radius_km`` there."""
    # The globe has 64,800 cells, whatever the number of points.
    cells = F.broadcast(cells.select("_cx", "_cy").distinct())
    boxes = ids.select(F.col("_pid").alias("_key"), "min_lon", "max_lon", "min_lat", "max_lat")
    edge = F.array(*[F.col(c).cast("double") for c in ("_part", "_ring", "ax", "ay", "bx", "by")])
    # Spark takes lists of edges for small and would broadcast them, hence the hints.
    bands = banded_edges(ids).groupBy("_pid", "_cy").agg(F.flatten(F.collect_list(edge)).alias("edges")).hint("merge")
    pieces = _cells(boxes, 0.0).join(cells, ["_cx", "_cy"], "left_semi").withColumnRenamed("_key", "_pid").join(bands, ["_pid", "_cy"])
    if radius_km is not None:
        ends = part_edges(ids).select(
            F.struct("_pid", F.array("ax", "ay", "bx", "by").alias("edge")).alias("_key"),
            F.least("ay", "by").alias("min_lat"), F.greatest("ay", "by").alias("max_lat"),
            F.least("ax", "bx").alias("min_lon"), F.greatest("ax", "bx").alias("max_lon"),
        )
        near = _cells(ends, radius_km * 1.01 + 1.0).join(cells, ["_cx", "_cy"], "left_semi").select("_key.*", "_cx", "_cy")
        near = near.groupBy("_pid", "_cx", "_cy").agg(F.flatten(F.collect_list("edge")).alias("outline"))
        pieces = pieces.join(near.hint("merge"), ["_pid", "_cx", "_cy"], "full")
    return stored(pieces.hint("merge").join(ids.drop("polys"), "_pid").withColumn("_cz", F.lit(0)), "pieces")


def _compare(points: DataFrame, lat: str, lon: str, table: DataFrame, radius_km: float | None = None, most: tuple[str, str] | None = None) -> DataFrame:
    """Pairs of points and polygons, with the columns of both: inside, or also closer than ``radius_km``, with ``distance_km``."""
    checkpoint_dir(points.sparkSession)
    ids = table.withColumn("_pid", F.monotonically_increasing_id()).checkpoint()
    cols = list(points.columns)
    own = [c for c in table.columns if c != "polys" and c not in cols]
    pts = _point_cell(points.where(is_usable(lat, lon)), lat, lon).withColumn("_cz", F.lit(0))
    pieces = _pieces(ids, radius_km, pts)
    left, right = split_hot_cubes(pts, pieces, (GROUP_POINTS, GROUP_PIECES))
    # A row has some points and areas, and for each pair the places of both among them.
    near, area = (StructType([StructField(f.name, f.dataType) for f in side.schema]) for side in (points, table.select(*own)))
    schema = StructType().add("_points", ArrayType(near)).add("_areas", ArrayType(area))
    schema = schema.add("_point", ArrayType(IntegerType())).add("_area", ArrayType(IntegerType())).add("_km", ArrayType(DoubleType()))

    def meet(near: pa.Table, areas: pa.Table) -> pa.Table:
        if most and len(near) and len(areas):
            near = near.take(pc.sort_indices(near, sort_keys=[(most[0], "descending"), (most[1], "ascending")]))
        px, py = (near[c].cast(pa.float64()).to_numpy() for c in (lon, lat))
        west, east, south, north = (areas[c].to_numpy() for c in ("min_lon", "max_lon", "min_lat", "max_lat"))
        edges = arrays(areas["edges"], 6) if len(near) and len(areas) else []
        outlines = arrays(areas["outline"], 4) if edges and radius_km is not None else []
        found, km = [], []
        for k, mine in enumerate(edges):
            rows = np.flatnonzero((px >= west[k]) & (px <= east[k]) & (py >= south[k]) & (py <= north[k])) if len(mine) else np.zeros(0, np.int64)
            if most:
                rows = rows[_first_inside(px[rows], py[rows], near[most[0]].to_numpy()[rows], mine)] if len(rows) else rows
            elif len(rows):
                rows = rows[contains(px[rows], py[rows], mine)]
            away = np.zeros(len(rows))
            if outlines and len(outlines[k]):
                others = np.setdiff1d(np.flatnonzero(_in_reach(px, py, outlines[k], radius_km)), rows, assume_unique=True)
                far = _outline_km(px[others], py[others], outlines[k])
                rows, away = np.concatenate((rows, others[far < radius_km])), np.concatenate((away, far[far < radius_km]))
            found.append(rows.astype(np.int32))
            km.append(away if outlines else away[:0])
        near, areas = near.select(cols), areas.select(own)
        tables = [_pair_row(near, areas.slice(k, ROW_PIECES), found[k : k + ROW_PIECES], km[k : k + ROW_PIECES]) for k in range(0, len(found), ROW_PIECES)]
        return pa.concat_tables([_pair_row(near[:0], areas[:0], [], [])[:0], *tables])

    keys = ["_cx", "_cy", "_lb", "_rb"]
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, schema)
    pairs = met.select("*", F.posexplode("_point").alias("_pair", "_p"))
    pairs = pairs.select(F.get("_points", "_p").alias("_p"), F.get("_areas", F.get("_area", "_pair")).alias("_a"), F.get("_km", "_pair").alias("distance_km"))
    return pairs.select("_p.*", "_a.*", *(["distance_km"] if radius_km is not None else []))


def _pair_row(points: pa.Table, areas: pa.Table, found: list[np.ndarray], km: list[np.ndarray]) -> pa.Table:
    """One row with the areas, the points ``found`` in any of them, and the pairs as places among both, with their distances if any."""
    which = np.concatenate([np.zeros(0, np.int32), *found])
    used = np.zeros(len(points), dtype=bool)
    used[which] = True
    place = np.cumsum(used, dtype=np.int32)[which] - 1
    area = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
    values = [
        points.filter(pa.array(used)).to_struct_array().combine_chunks(), areas.to_struct_array().combine_chunks(),
        pa.array(place, pa.int32()), pa.array(area, pa.int32()), pa.array(np.concatenate([np.zeros(0), *km])),
    ]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
    return pa.table(lists, names=["_points", "_areas", "_point", "_area", "_km"])


def points_in_polygons(points: DataFrame, lat: str, lon: str, table: DataFrame, most: tuple[str, str] | None = None) -> DataFrame:
    """Every (point, polygon) pair with the point inside (even-odd rule per ring, holes excluded).

    ``most`` names a number and a text column of the points. Then only pairs are returned that can
    be the one with the greatest number of a polygon, or tie with it: of equal numbers, those with the least text. Points are then
    tried from the greatest number on, so that their count hardly matters.
    """
    return _compare(points, lat, lon, table, most=most)


def _band(lat: Column) -> Column:
    """The one-degree latitude band of a vertex; those off the globe share the band beyond each pole."""
    return F.floor(F.greatest(F.least(lat, F.lit(91.0)), F.lit(-91.0)))


def banded_edges(table: DataFrame) -> DataFrame:
    """Ring edges of each polygon row (``_pid``), once for each latitude band (``_cy``) that they touch."""
    return part_edges(table).select(
        "_pid", "_part", "_ring", "ax", "ay", "bx", "by",
        F.explode(F.sequence(_band(F.least("ay", "by")), _band(F.greatest("ay", "by")))).alias("_cy"),
    )


def part_edges(table: DataFrame) -> DataFrame:
    """Ring edges with their polygon row (``_pid``), part (``_part``, the polygon of a MultiPolygon) and ring."""
    parts = table.select("_pid", F.posexplode("polys").alias("_part", "poly"))
    rings = parts.select("_pid", "_part", F.posexplode("poly").alias("_ring", "ring")).where(F.size("ring") > 0)
    idx = rings.select("_pid", "_part", "_ring", "ring", F.explode(F.sequence(F.lit(0), F.size("ring") - 1)).alias("i"))
    a = F.get(F.col("ring"), F.col("i"))
    b = F.get(F.col("ring"), (F.col("i") + 1) % F.size("ring"))
    edges = idx.select(
        "_pid", "_part", "_ring", F.get(a, 0).alias("ax"), F.get(a, 1).alias("ay"), F.get(b, 0).alias("bx"), F.get(b, 1).alias("by")
    )
    return edges.where(is_usable("ax", "ay", "bx", "by"))


def points_near_polygons(points: DataFrame, lat: str, lon: str, table: DataFrame, radius_km: float) -> DataFrame:
    """Every (point, polygon) pair closer than ``radius_km``, with ``distance_km`` (0 inside).

    Other distances are the least one to any ring edge. Each edge is listed in the one-degree cells of its
    bounding box padded by the radius, so a point finds all edges near it in its own cell. Cells go
    round the antimeridian.
    """
    return _compare(points, lat, lon, table, radius_km)
