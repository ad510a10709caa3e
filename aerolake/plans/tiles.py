"""Clustered map markers: points counted per web-map tile, at every zoom level."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import on_globe
from aerolake.session import stored

#: The closest zoom level with tiles of its own.
DEEPEST = 14


def _tile(share: Column, zoom: int) -> Column:
    """The tile at a share of the map's width or height; points beyond the edge count in the outermost one."""
    last = (1 << zoom) - 1
    return F.floor(F.greatest(F.least(share * (1 << zoom), F.lit(float(last))), F.lit(0.0))).cast("int")


def map_tile_pyramid(tables: Mapping[str, DataFrame], deepest: int = DEEPEST) -> DataFrame:
    """``(entity, zoom, x, y, n_points, latitude, longitude, name)`` for every tile that holds a point.

    Points are counted once, in the tiles of the deepest level; tiles of the other levels sum those they are made of. The
    marker stands at the mean of its points, and has a name if it is a single one.
    """
    points = None
    for entity, table in tables.items():
        found = table.where(on_globe("latitude", "longitude")).select(F.lit(entity).alias("entity"), "latitude", "longitude", "name")
        points = found if points is None else points.unionByName(found)
    # Mercator's height, from the positive side, where it is computed exactly.
    height = F.signum("latitude") * F.asinh(F.tan(F.radians(F.abs("latitude"))))
    tiles = points.withColumns({"x": _tile((F.col("longitude") + 180) / 360, deepest), "y": _tile((1 - height / math.pi) / 2, deepest)})
    tiles = tiles.groupBy("entity", "x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("lat"), F.sum("longitude").alias("lon"), F.min("name").alias("name")
    )
    levels = stored(tiles, "tiles").withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    above = [F.expr(f"shiftright({axis}, {deepest} - zoom)").alias(axis) for axis in "xy"]
    sums = levels.groupBy("entity", "zoom", *above).agg(*[F.sum(c).alias(c) for c in ("n", "lat", "lon")], F.min("name").alias("name"))
    n = F.col("n")
    return sums.select("entity", "zoom", "x", "y", n.alias("n_points"), (F.col("lat") / n).alias("latitude"), (F.col("lon") / n).alias("longitude"), F.when(n == 1, F.col("name")).alias("name"))
