"""Views and reports over the PROCESSED and GOLD tables.

Each function takes the stored tables as DataFrames and returns a
DataFrame; none collects to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.geo import is_finite, is_usable, on_globe
from aerolake.operators.radius_join import radius_join
from aerolake.operators.ranking import top_k_per_group
from aerolake.plans.layers import airspace_points


def _norm_country(c: Column) -> Column:
    """Trimmed, upper-cased country; NULL for NULL or empty."""
    t = F.upper(F.trim(c))
    return F.when(t != "", t)


# --- dashboard and REST views ---------------------------------------------------


def map_points(airports: DataFrame) -> DataFrame:
    """The four columns behind the airport map; unusable points are kept."""
    return airports.select("name", "country", "latitude", "longitude")


def map_extent(airports: DataFrame) -> DataFrame:
    """Bounding box of airport points, NULL and NaN ignored; exactly one row."""
    lat = F.when(is_usable("latitude"), F.col("latitude"))
    lon = F.when(is_usable("longitude"), F.col("longitude"))
    return airports.agg(
        F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"), F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon")
    )


def json_export(airports: DataFrame) -> DataFrame:
    """One JSON document per airport, without ``_id``, NULLs written as null."""
    cols = [F.col(f"`{c}`") for c in airports.columns if c != "_id"]
    doc = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return airports.select("name", doc.alias("doc"))


def preview(collection: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in a repeatable order (ascending, NULL first)."""
    return collection.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def airport_geojson(airports: DataFrame) -> DataFrame:
    """GeoJSON point features for airports with a point on the globe."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude").alias("coordinates")).alias("geometry"),
        F.struct("name", "country").alias("properties"),
    )
    return airports.where(on_globe("latitude", "longitude")).select(
        "name", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    )


def country_extents(airports: DataFrame) -> DataFrame:
    """Per normalised country: airport count and bounding box of valid points."""
    ok = on_globe("latitude", "longitude")
    lat = F.when(ok, F.col("latitude"))
    lon = F.when(ok, F.col("longitude"))
    return airports.groupBy(_norm_country(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("n_airports"),
        F.min(lat).alias("min_lat"),
        F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"),
        F.max(lon).alias("max_lon"),
    )


def top_countries(airports: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with most airports (normalised names, NULL and empty left out)."""
    counts = (
        airports.select(_norm_country(F.col("country")).alias("country"))
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_airports"))
    )
    top = counts.orderBy(F.desc("n_airports"), F.asc("country")).limit(n)
    # At most n rows remain, so one window over them is cheap.
    w = Window.orderBy(F.desc("n_airports"), F.asc("country"))
    return top.select(F.row_number().over(w).alias("rank"), "country", "n_airports")


# --- GOLD reports ---------------------------------------------------------------


def gold_type_counts(pairs: DataFrame) -> DataFrame:
    """Airport/airspace pairs per (country, type): pairs, distinct airports, least distance."""
    return pairs.groupBy("country", "type").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_distinct(F.struct("airport_name")).alias("n_airports"),
        F.min("distance_km").alias("min_km"),
    )


def _with_pair_flag(airports: DataFrame, pairs: DataFrame, key: str = "airport_name") -> DataFrame:
    """Airports with ``has_pair``; names are unique in PROCESSED, NULL included."""
    matched = pairs.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = airports.join(matched, airports["name"].eqNullSafe(matched["_k"]), "left")
    return joined.withColumn("has_pair", F.coalesce(F.col("_hit"), F.lit(False))).drop("_k", "_hit")


def country_obstacle_exposure(airports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per country as stored: airports, airports with an obstacle pair, and the share."""
    flagged = _with_pair_flag(airports, pairs)
    return flagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_airports"),
        F.count_if("has_pair").alias("n_exposed"),
    ).withColumn("share", F.col("n_exposed").cast("double") / F.col("n_airports"))


def airports_without_obstacles(airports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Airports with a usable point and no obstacle pair."""
    usable = airports.where(is_usable("latitude", "longitude"))
    return _with_pair_flag(usable, pairs).where(~F.col("has_pair")).select(
        F.col("name").alias("airport_name"), "country"
    )


def airspaces_without_airports(airspaces: DataFrame, pairs: DataFrame) -> DataFrame:
    """Airspaces whose first vertex is finite and has no airport pair."""
    pts = airspace_points(airspaces).where(is_finite("vertex_lat", "vertex_lon"))
    matched = pairs.select(F.col("airspace_name").alias("_k")).distinct()
    return pts.join(matched, pts["name"].eqNullSafe(matched["_k"]), "left_anti").select(
        F.col("name").alias("airspace_name"), "type", "country"
    )


def obstacle_pairs(airports: DataFrame, obstacles: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Airport/obstacle pairs with the attributes the reports need from both sides."""
    return radius_join(
        airports,
        obstacles,
        ("latitude", "longitude"),
        ("latitude", "longitude"),
        radius_km,
        [F.col("name").alias("airport_name"), "country", F.col("elevation_parsed").alias("airport_elevation")],
        [
            F.col("name").alias("obstacle_name"),
            "type",
            "lighted",
            F.col("elevation_parsed").alias("obstacle_elevation"),
            F.col("height_parsed").alias("obstacle_height"),
        ],
    )


def airport_obstacle_summary(airports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per airport: obstacles under the radius, nearest, tallest and lit ones.

    ``pairs`` comes from :func:`obstacle_pairs`.
    """
    h = F.col("obstacle_height.value")
    per = pairs.groupBy("airport_name").agg(
        F.count(F.lit(1)).alias("n_obstacles"),
        F.min("distance_km").alias("nearest_km"),
        F.max(F.when(is_usable(h), h)).alias("max_height"),
        F.count_if(F.col("lighted") == F.lit(True)).alias("n_lighted"),
    )
    joined = airports.join(per, airports["name"].eqNullSafe(per["airport_name"]), "left")
    return joined.select(
        F.col("name").alias("airport_name"),
        "country",
        F.coalesce("n_obstacles", F.lit(0)).cast("bigint").alias("n_obstacles"),
        "nearest_km",
        "max_height",
        F.coalesce("n_lighted", F.lit(0)).cast("bigint").alias("n_lighted"),
    )


def obstacle_clearance(pairs: DataFrame) -> DataFrame:
    """Per pair: obstacle top above the airport elevation, when all units agree."""
    oe, oh, ae = F.col("obstacle_elevation"), F.col("obstacle_height"), F.col("airport_elevation")
    ok = (
        oe.value.isNotNull() & oh.value.isNotNull() & ae.value.isNotNull()
        & oe.unit.isNotNull() & (oe.unit == oh.unit) & (oh.unit == ae.unit)
    )
    return pairs.select(
        "airport_name",
        "obstacle_name",
        "distance_km",
        F.when(ok, oe.value + oh.value - ae.value).alias("top_above_airport"),
        F.when(ok, oe.unit).alias("unit"),
    )


def tall_obstacles_near_airports(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Per airport, the ``k`` tallest obstacles among its pairs."""
    h = F.col("obstacle_height.value")
    usable = pairs.where(is_usable(h)).select(
        "airport_name", "obstacle_name", h.alias("height_value"), F.col("obstacle_height.unit").alias("height_unit"), "distance_km"
    )
    order = [F.desc("height_value"), F.asc("distance_km"), F.asc_nulls_last("obstacle_name")]
    ranked = top_k_per_group(usable, ["airport_name"], order, k)
    return ranked.select("airport_name", "rank", "obstacle_name", "height_value", "height_unit", "distance_km")


#: Radii of the sweep, in km.
SWEEP_RADII = (1.0, 2.0, 5.0, 10.0, 20.0, 30.0)


def radius_sweep(airports: DataFrame, obstacles: DataFrame, radii=SWEEP_RADII) -> DataFrame:
    """Pairs and distinct airports under each radius, from one join at the largest."""
    pairs = radius_join(
        airports, obstacles, ("latitude", "longitude"), ("latitude", "longitude"), max(radii),
        [F.col("name").alias("airport_name")], [F.col("name").alias("obstacle_name")],
    )
    aggs = []
    for i, r in enumerate(radii):
        within = F.col("distance_km") < F.lit(r)
        aggs += [F.count_if(within).alias(f"p{i}"), F.count_distinct(F.when(within, F.struct("airport_name"))).alias(f"a{i}")]
    wide = pairs.agg(*aggs)
    stack = ", ".join(f"{float(r)}D, p{i}, a{i}" for i, r in enumerate(radii))
    return wide.selectExpr(f"stack({len(radii)}, {stack}) as (radius_km, n_pairs, n_airports)")


def close_airport_pairs(airports: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Unordered pairs of differently named airports closer than ``radius_km``."""
    named = airports.where(F.col("name").isNotNull())
    pairs = radius_join(
        named, named, ("latitude", "longitude"), ("latitude", "longitude"), radius_km,
        [F.col("name").alias("name_a"), F.col("country").alias("country_a")],
        [F.col("name").alias("name_b"), F.col("country").alias("country_b")],
    )
    return pairs.where(F.col("name_a") < F.col("name_b")).select("name_a", "name_b", "country_a", "country_b", "distance_km")


# --- data quality ------------------------------------------------------------------


def obstacle_density_grid(obstacles: DataFrame) -> DataFrame:
    """Obstacles per one-degree cell with the tallest height and lit count."""
    h = F.col("height_parsed.value")
    return (
        obstacles.where(on_globe("latitude", "longitude"))
        .groupBy(F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon"))
        .agg(
            F.count(F.lit(1)).alias("n_obstacles"),
            F.max(F.when(is_usable(h), h)).alias("max_height"),
            F.count_if(F.col("lighted") == F.lit(True)).alias("n_lighted"),
        )
    )


def invalid_coordinates(airports: DataFrame, obstacles: DataFrame) -> DataFrame:
    """Processed airports and obstacles whose point cannot be placed, with the problem."""

    def problems(df: DataFrame, entity: str) -> DataFrame:
        lat, lon = F.col("latitude"), F.col("longitude")
        problem = (
            F.when(lat.isNull() | lon.isNull(), "missing")
            .when(~is_finite(lat, lon), "not_finite")
            .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), "out_of_range")
        )
        return df.select(F.lit(entity).alias("entity"), "name", "latitude", "longitude", problem.alias("problem")).where(
            F.col("problem").isNotNull()
        )

    return problems(airports, "airport").unionByName(problems(obstacles, "obstacle"))


def measurement_census(airports: DataFrame, obstacles: DataFrame) -> DataFrame:
    """Parsed measurements counted by state, unit code and reference datum code."""

    def states(df: DataFrame, entity: str, fld: str) -> DataFrame:
        m = F.col(f"{fld}_parsed")
        state = (
            F.when(m.isNull(), "missing")
            .when(m.value.isNull() & m.unit.isNull() & m.referenceDatum.isNull(), "unreadable")
            .when(m.value.isNull(), "no_value")
            .otherwise("ok")
        )
        return df.select(
            F.lit(entity).alias("entity"), F.lit(fld).alias("field"), state.alias("state"),
            m.unit.alias("unit"), m.referenceDatum.alias("referenceDatum"),
        )

    parts = states(airports, "airport", "elevation").unionByName(states(obstacles, "obstacle", "elevation")).unionByName(
        states(obstacles, "obstacle", "height")
    )
    return parts.groupBy("entity", "field", "state", "unit", "referenceDatum").agg(F.count(F.lit(1)).alias("n_rows"))


def airspace_limit_inversions(airspaces: DataFrame) -> DataFrame:
    """Airspaces whose lower limit lies above the upper one in the same unit code."""
    lo, hi = F.col("lowerLimit_value"), F.col("upperLimit_value")
    cond = is_usable(lo, hi) & F.col("lowerLimit_unit").isNotNull() & (F.col("lowerLimit_unit") == F.col("upperLimit_unit")) & (lo > hi)
    return airspaces.where(cond).select("name", "lowerLimit_value", "upperLimit_value", F.col("lowerLimit_unit").alias("unit"))


# --- documents ---------------------------------------------------------------------


#: Distances closer than this many km are ties.
TIE_KM = 1e-9


def _nearest_first(pairs: DataFrame, name: str) -> DataFrame:
    """``(of, found)``: each airport's partners as one list, ordered by distance and, among ties, by name.

    A list is part of its airport's document, so an airport's pairs are ordered in one task.
    """
    nearer = Window.partitionBy("airport_name").orderBy("distance_km")
    apart = F.coalesce((F.col("distance_km") - F.lag("distance_km").over(nearer) > TIE_KM).cast("int"), F.lit(0))
    ranked = pairs.withColumn("_apart", apart).withColumn("_rank", F.sum("_apart").over(nearer.rowsBetween(Window.unboundedPreceding, 0)))
    element = F.struct("_rank", F.col(name).isNull().alias("_last"), F.col(name).alias("name"), "type", F.round("distance_km", 3).alias("distance_km"))
    lists = ranked.groupBy(F.col("airport_name").alias("of")).agg(F.array_sort(F.collect_list(element)).alias("found"))
    return lists.withColumn("found", F.transform("found", lambda e: F.struct(e["name"].alias("name"), e["type"].alias("type"), e["distance_km"].alias("distance_km"))))


def airport_dossiers(airports: DataFrame, airport_airspaces: DataFrame, airport_obstacles: DataFrame) -> DataFrame:
    """One document per airport with all its airspaces and obstacles, nearest first; both lists may be empty."""
    out = airports.select("name", "country", "latitude", "longitude", "elevation_parsed")
    for column, pairs, name in (("airspaces", airport_airspaces, "airspace_name"), ("obstacles", airport_obstacles, "obstacle_name")):
        found = _nearest_first(pairs, name)
        joined = out.join(found, F.col("name").eqNullSafe(F.col("of")), "left")
        out = joined.select(*out.columns, F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias(column))
    return out
