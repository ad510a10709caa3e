"""The three table layers as DataFrame plans.

* :func:`raw_table`: distinct message bodies with their first arrival;
* :func:`processed_table`: typed records, first record per name;
* :func:`parsed_raw_table`: the older RAW layer, records stored as columns;
* :func:`airport_obstacles` / :func:`airport_airspaces`: GOLD radius joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import first_vertex
from aerolake.functions.records import decode_payload
from aerolake.operators.dedup import dedup_content, first_per_key
from aerolake.operators.radius_join import radius_join
from aerolake.operators.records import (
    TYPINGS,
    as_inferred_columns,
    explode_records,
    infer_schema,
    type_records,
)

ORDER = ("partition", "offset", "pos")

#: Checked columns of the older RAW layer, per entity, in order.
PARSED_RAW_COLUMNS = {
    "airports": (("name", "string"), ("_id", "string"), ("country", "string"), ("type", "bigint"), ("lat", "string"), ("lon", "string"), ("elevation", "string")),
    "airspaces": (("name", "string"), ("_id", "string"), ("country", "string"), ("type", "bigint"), ("icaoClass", "bigint"), ("lowerLimit_value", "string"), ("upperLimit_value", "string"), ("geometry", "string")),
    "obstacles": (("name", "string"), ("_id", "string"), ("country", "string"), ("type", "bigint"), ("latitude", "string"), ("longitude", "string"), ("elevation", "string"), ("height", "string"), ("lighted", "boolean")),
}


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Messages with the value decoded as text in ``json``."""
    return messages.withColumn("json", decode_payload("value"))


def raw_table(messages: DataFrame) -> DataFrame:
    """RAW: one row per distinct body (compared as bytes), at its first arrival.

    Columns ``json, partition, offset``. Grouping is on the raw bytes so that
    distinct byte strings that are not valid UTF-8 stay distinct rows.
    """
    first = dedup_content(messages.select("value", "partition", "offset"), "value")
    return first.select(decode_payload("value").alias("json"), "partition", "offset")


def processed_table(raw: DataFrame, entity: str, schema: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """PROCESSED: typed records of the RAW bodies, the first per name.

    Records are ordered by the RAW row's (partition, offset), then array
    position. Fields other than the entity's typed ones pass through with the
    types inferred over all RAW records (pass ``schema`` to skip inference).
    """
    if schema is None:
        schema = infer_schema(raw, "json")
    records = explode_records(raw, "json", keep=("partition", "offset"))
    typed = type_records(records, TYPINGS[entity], schema, keep=ORDER)
    return first_per_key(typed, ["name"], ORDER, drop_order=True)


def parsed_raw_table(messages: DataFrame, entity: str, schema: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Older RAW layer: records of every message, first per name, as inferred columns.

    Records of every message count, with no content deduplication in the
    result, and no field is retyped: each field keeps the type inferred over
    all records, except that the entity's checked columns
    (:data:`PARSED_RAW_COLUMNS`) always have their listed type.
    """
    # Identical bodies hold identical records and the earliest copy comes first,
    # so the first record per name over all messages is the first record per
    # name over the distinct bodies at their first arrival; parsing each
    # distinct body once gives the same rows and the same inferred types.
    decoded = raw_table(messages)
    if schema is None:
        schema = infer_schema(decoded, "json")
    inferred = dict(schema)
    # The checked columns keep their documented types whatever a given input
    # holds; a number in a string column keeps its spelling.
    inferred.update(dict(PARSED_RAW_COLUMNS[entity]))
    listed = [n for n, _ in PARSED_RAW_COLUMNS[entity]]
    records = explode_records(decoded, "json", keep=("partition", "offset"), keep_spelling=True)
    cols = as_inferred_columns(records, sorted(inferred.items()), keep=ORDER, first=listed)
    return first_per_key(cols, ["name"], ORDER, drop_order=True)


def processed_from_parsed(parsed: DataFrame, entity: str) -> DataFrame:
    """PROCESSED rows from the older RAW layer, typed like :func:`processed_table`.

    Each stored column is turned back into the text a record map holds, so
    the same typing applies; rows are already one per name.
    """
    entries = []
    for f in parsed.schema.fields:
        c = F.col(f"`{f.name}`")
        kind = f.dataType.simpleString()
        if kind == "string":
            text = c
        elif kind.startswith(("struct", "array", "map")):
            text = F.to_json(c)
        else:
            text = c.cast("string")
        entries += [F.lit(f.name), text]
    record = F.map_from_arrays(
        F.array(*entries[0::2]) if entries else F.array().cast("array<string>"),
        F.array(*entries[1::2]) if entries else F.array().cast("array<string>"),
    )
    rows = parsed.select(record.alias("record"))
    schema = [(f.name, f.dataType.simpleString()) for f in parsed.schema.fields]
    return type_records(rows, TYPINGS[entity], schema, keep=())


def airport_obstacles(airports: DataFrame, obstacles: DataFrame, radius_km: float = 5.0, strategy: str = "grid") -> DataFrame:
    """GOLD: every airport and obstacle less than ``radius_km`` apart, with the distance."""
    return radius_join(
        airports,
        obstacles,
        ("latitude", "longitude"),
        ("latitude", "longitude"),
        radius_km,
        [F.col("name").alias("airport_name"), "country"],
        [F.col("name").alias("obstacle_name"), "type"],
        strategy=strategy,
    )


def airspace_points(airspaces: DataFrame) -> DataFrame:
    """Airspaces with ``vertex_lat``/``vertex_lon``, the first vertex of their geometry."""
    fv = first_vertex("geometry")
    # Emitting the vertex from a generator parses each geometry once: filters
    # on the vertex (usable point, join keys) cannot be pushed below it, so
    # the optimizer does not copy the parse into every predicate.
    vertex = F.struct(fv["lat"].alias("vertex_lat"), fv["lon"].alias("vertex_lon"))
    return airspaces.select("*", F.inline(F.array(vertex)))


def airport_airspaces(airports: DataFrame, airspaces: DataFrame, radius_km: float = 30.0, strategy: str = "grid") -> DataFrame:
    """GOLD: every airport less than ``radius_km`` from an airspace's first vertex.

    The first vertex stands in for the airspace, as in the original job; it
    is not a centre, and an airport inside a large airspace can be missed.
    """
    return radius_join(
        airports,
        airspace_points(airspaces),
        ("latitude", "longitude"),
        ("vertex_lat", "vertex_lon"),
        radius_km,
        [F.col("name").alias("airport_name"), "country"],
        [F.col("name").alias("airspace_name"), "type"],
        strategy=strategy,
    )
