"""Checks of airspaces against each other and against the obstacles inside them, in metres above sea level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.records import in_metres
from aerolake.operators.overlaps import overlapping_areas
from aerolake.operators.polygons import points_in_polygons, polygon_table


def airspace_heights(airspaces: DataFrame) -> DataFrame:
    """``airspaces`` with their limits in metres, ``lower_m`` and ``upper_m``."""
    return airspaces.withColumns({f"{end}_m": in_metres(f"{end}Limit_value", f"{end}Limit_unit") for end in ("lower", "upper")})


def airspace_conflicts(airspaces: DataFrame) -> DataFrame:
    """Pairs of named airspaces that share both ground and heights, with the heights they share.

    An airspace without two known limits, or with the lower above the upper one, has no conflicts.
    """
    found = overlapping_areas(airspace_heights(airspaces), "name", "lower_m", "upper_m")
    return found.select(F.col("key_a").alias("name_a"), F.col("key_b").alias("name_b"), F.col("low").alias("from_m"), F.col("high").alias("to_m"))


def airspace_obstacle_heights(obstacles: DataFrame, airspaces: DataFrame) -> DataFrame:
    """Per airspace, the tallest obstacle inside it, and whether its top reaches the lower limit.

    Heights within a micrometre are ties, which go to the least name. Airspaces are rows, so two
    of the same name, or without one, stay apart.
    """
    height = in_metres("height_parsed.value", "height_parsed.unit")
    top = in_metres("elevation_parsed.value", "elevation_parsed.unit") + height
    points = obstacles.select(F.col("name").alias("obstacle_name"), height.alias("height_m"), top.alias("top_m"), "latitude", "longitude")
    table = polygon_table(airspace_heights(airspaces), "name", keep=["type", "lower_m", F.monotonically_increasing_id().alias("airspace")])
    inside = points_in_polygons(points.where(F.col("height_m").isNotNull()), "latitude", "longitude", table, most=("height_m", "obstacle_name"))
    place = ["airspace", F.col("_key").alias("airspace_name"), "type", "lower_m"]
    inside = inside.select(*place, "obstacle_name", "height_m", "top_m").checkpoint()
    tallest = inside.groupBy("airspace").agg(F.max("height_m").alias("most"))
    close = inside.join(tallest, "airspace").where(F.col("height_m") >= F.col("most") - 1e-6)
    first = F.struct(F.col("obstacle_name").isNull(), "obstacle_name", -F.col("height_m"))
    best = close.groupBy("airspace", "airspace_name", "type", "lower_m").agg(F.min_by(F.struct("obstacle_name", "height_m", "top_m"), first).alias("o"))
    return best.select("airspace_name", "type", "o.*", "lower_m", (F.col("o.top_m") >= F.col("lower_m")).alias("reaches_lower"))
