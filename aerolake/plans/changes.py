"""How the GOLD pairs differ from those of an earlier time.

The earlier tables need not exist any more: they follow from the messages that had come by then.
Only pairs with an airport, airspace or obstacle that has moved, appeared or vanished can differ, so
only these are joined again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import first_vertex
from aerolake.functions.records import decode_payload
from aerolake.operators.radius_join import radius_join
from aerolake.operators.records import TYPINGS, explode_records, type_records
from aerolake.session import stored

#: Distances of one pair that differ by no more than this many km are the same.
SAME_KM = 1e-6


def kept_points(messages: DataFrame, entity: str, since: datetime) -> DataFrame:
    """``(name, old, new)``: the point of each name's kept record, from messages before ``since`` and from all.

    A point is ``struct<lat, lon>``, an airspace's the first vertex of its geometry; NULL where there is no record.
    Every distinct body is parsed once for both states.
    """
    place = F.struct("partition", "offset")
    bodies = messages.groupBy("value").agg(F.min(F.when(F.col("timestamp") < F.lit(since), place)).alias("before"), F.min(place).alias("place"))
    bodies = bodies.withColumn("json", decode_payload("value"))
    records = type_records(explode_records(bodies, keep=("before", "place")), TYPINGS[entity], keep=("before", "place", "pos"))
    if entity == "airspaces":
        vertex = first_vertex("geometry")
        point = F.struct(vertex["lat"].alias("lat"), vertex["lon"].alias("lon"))
    else:
        point = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    records = records.select("name", "before", "place", "pos", point.alias("point"))
    first = {"old": F.when(F.col("before").isNotNull(), F.struct("before", "pos")), "new": F.struct("place", "pos")}
    return records.groupBy("name").agg(*[F.min_by("point", order).alias(state) for state, order in first.items()])


def changed_pairs(airports: DataFrame, others: DataFrame, radius_km: float) -> DataFrame:
    """``(airport_name, other_name, old_km, new_km)``: pairs under ``radius_km`` in the old or new state that can differ.

    Both inputs come from :func:`kept_points`. Pairs of two unchanged points are left out.
    """

    def pairs(state: str) -> DataFrame:
        def side(points: DataFrame, changed: bool | None) -> DataFrame:
            chosen = points if changed is None else points.where(F.col("changed") == changed)
            return chosen.select("name", f"{state}.lat", f"{state}.lon")

        def near(left: DataFrame, right: DataFrame) -> DataFrame:
            name = F.col("name")
            return radius_join(left, right, ("lat", "lon"), ("lat", "lon"), radius_km, [name.alias("airport_name")], [name.alias("other_name")], distance_col=f"{state}_km")

        return near(side(airports, True), side(others, None)).unionByName(near(side(airports, False), side(others, True)))

    old = pairs("old").withColumnsRenamed({"airport_name": "a", "other_name": "o"})
    both = pairs("new").join(old, F.col("airport_name").eqNullSafe(F.col("a")) & F.col("other_name").eqNullSafe(F.col("o")), "full_outer")
    # Names can be NULL, so the side that has the pair is told by its distance.
    here = F.col("new_km").isNotNull()
    names = [F.when(here, F.col(new)).otherwise(F.col(old)).alias(new) for new, old in (("airport_name", "a"), ("other_name", "o"))]
    return both.select(*names, "old_km", "new_km")


def gold_changes(topics: dict[str, DataFrame], since: datetime, radii: dict[str, tuple[str, float]]) -> DataFrame:
    """``(collection, airport_name, other_name, change, old_km, new_km)`` for every pair that differs since ``since``.

    ``topics`` holds each entity's messages; ``radii`` the entity and radius of each collection of pairs with airports.
    """
    points = {}
    for entity, messages in topics.items():
        found = kept_points(messages, entity, since)
        points[entity] = stored(found.withColumn("changed", ~F.col("old").eqNullSafe(F.col("new"))), f"{entity}-points")
    out = None
    for collection, (entity, radius_km) in radii.items():
        pairs = changed_pairs(points["airports"], points[entity], radius_km)
        change = (
            F.when(F.col("old_km").isNull(), "appeared").when(F.col("new_km").isNull(), "vanished").when(F.abs(F.col("new_km") - F.col("old_km")) > SAME_KM, "moved")
        )
        rows = pairs.select(F.lit(collection).alias("collection"), "airport_name", "other_name", change.alias("change"), "old_km", "new_km")
        out = rows if out is None else out.unionByName(rows)
    return out.where(F.col("change").isNotNull())
