"""Record operators: explode bodies into records, infer and apply types.

Schema inference is a distributed aggregate: every record contributes the
JSON kind of each top-level field, and kinds merge per field the way Spark's
JSON reader merges types. Only the merged schema (one row per field name)
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.records import (
    RECORD_KINDS,
    RECORD_MAP,
    body_records,
    field,
    parse_measurement,
    to_double,
    typed,
)


def explode_records(df: DataFrame, body: str = "json", keep: Sequence[str] = ("partition", "offset"), value_type: str = RECORD_MAP, keep_spelling: bool = False) -> DataFrame:
    """One row per record of each body: ``keep`` columns, ``pos`` and ``record``.

    ``record`` is ``map<string,string>`` (or ``map<string,variant>`` with
    ``value_type=RECORD_KINDS``). Bodies that are not an object or an array of
    objects give no rows, and non-object array elements are skipped while
    keeping the positions of the others.
    """
    exploded = df.select(*keep, F.posexplode(body_records(body, value_type, keep_spelling)).alias("pos", "record"))
    return exploded.where(F.col("record").isNotNull())


def value_kind(v) -> Column:
    """JSON kind of a variant value: null, int, num, string, bool, object or array."""
    s = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), "null")
        .when(s == "BIGINT", "int")
        .when(s.startswith("DECIMAL") | (s == "DOUBLE") | (s == "FLOAT"), "num")
        .when(s == "BOOLEAN", "bool")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("string")
    )


def _spark_type_of_variant_schema(schema: Column) -> Column:
    """Variant schema text (``OBJECT<a: BIGINT, ...>``) as Spark DDL with JSON-reader types."""
    out = F.regexp_replace(schema, r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE")
    out = F.regexp_replace(out, r"\bFLOAT\b", "DOUBLE")
    out = F.regexp_replace(out, r"\b(VARIANT|VOID)\b", "STRING")
    return F.regexp_replace(out, r"\bOBJECT<", "STRUCT<")


def field_statistics(records: DataFrame, group_cols: Sequence[str] = (), record: str = "record") -> DataFrame:
    """Per group and top-level field: merged JSON type and fill counts.

    ``records`` holds ``map<string,variant>`` records. Columns: ``group_cols``,
    ``field``, ``json_type`` (bigint, double, boolean, struct, array or
    string), ``ddl`` (the full Spark type), ``n_present``, ``n_records``
    (present and not null) and ``n_null`` (present and null).
    """
    kv = records.select(*group_cols, F.explode(record).alias("field", "value"))
    kv = kv.withColumn("kind", value_kind(F.col("value")))
    nested = F.when(F.col("kind").isin("object", "array"), F.col("value"))
    agg = kv.groupBy(*group_cols, "field").agg(
        F.collect_set("kind").alias("kinds"),
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.col("kind") == "null").alias("n_null"),
        F.schema_of_variant_agg(nested).alias("nested"),
    )
    k = F.array_remove(F.col("kinds"), "null")

    def only(*allowed: str) -> Column:
        return F.size(F.array_except(k, F.array(*[F.lit(a) for a in allowed]))) == 0

    json_type = (
        F.when(F.size(k) == 0, "string")
        .when(only("int"), "bigint")
        .when(only("int", "num"), "double")
        .when(only("bool"), "boolean")
        .when(only("object"), "struct")
        .when(only("array"), "array")
        .otherwise("string")
    )
    ddl = F.when(json_type.isin("struct", "array"), _spark_type_of_variant_schema(F.col("nested"))).otherwise(json_type)
    return agg.select(
        *group_cols,
        "field",
        json_type.alias("json_type"),
        ddl.alias("ddl"),
        "n_present",
        (F.col("n_present") - F.col("n_null")).alias("n_records"),
        "n_null",
    )


def infer_schema(bodies: DataFrame, body: str = "json") -> list[tuple[str, str]]:
    """Merged top-level record schema of a set of bodies as (field, DDL type) pairs.

    Runs one aggregation job; only one row per field name comes back.
    """
    recs = explode_records(bodies, body, keep=(), value_type=RECORD_KINDS)
    rows = field_statistics(recs).select("field", "ddl").collect()
    return sorted((r["field"], r["ddl"]) for r in rows)


@dataclass(frozen=True)
class EntityTyping:
    """How records of one entity become PROCESSED rows.

    ``columns`` lists output columns in order, each a name and a function of
    the record map; ``consumed`` fields are not passed through.
    """

    columns: tuple[tuple[str, Callable[[Column], Column]], ...]
    consumed: frozenset = dc_field(default_factory=frozenset)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


def _text(name: str, ddl: str = "string") -> tuple[str, Callable[[Column], Column]]:
    return name, lambda r: typed(field(r, name), ddl)


AIRPORT_TYPING = EntityTyping(
    columns=(
        _text("name"),
        _text("_id"),
        _text("icaoCode"),
        _text("type", "bigint"),
        _text("country"),
        _text("elevation"),
        ("latitude", lambda r: to_double(field(r, "lat"))),
        ("longitude", lambda r: to_double(field(r, "lon"))),
        ("elevation_parsed", lambda r: parse_measurement(field(r, "elevation"))),
    ),
    consumed=frozenset({"lat", "lon"}),
)

AIRSPACE_TYPING = EntityTyping(
    columns=(
        _text("name"),
        _text("_id"),
        _text("type", "bigint"),
        _text("icaoClass", "bigint"),
        _text("country"),
        _text("lowerLimit_value", "double"),
        _text("lowerLimit_unit", "bigint"),
        _text("upperLimit_value", "double"),
        _text("upperLimit_unit", "bigint"),
        _text("geometry"),
    ),
)

OBSTACLE_TYPING = EntityTyping(
    columns=(
        _text("name"),
        _text("_id"),
        _text("type", "bigint"),
        _text("country"),
        _text("latitude", "double"),
        _text("longitude", "double"),
        _text("elevation"),
        _text("height"),
        _text("lighted", "boolean"),
        ("elevation_parsed", lambda r: parse_measurement(field(r, "elevation"))),
        ("height_parsed", lambda r: parse_measurement(field(r, "height"))),
    ),
)

TYPINGS = {"airports": AIRPORT_TYPING, "airspaces": AIRSPACE_TYPING, "obstacles": OBSTACLE_TYPING}


def free_names(names: Sequence[str], taken: Sequence[str]) -> dict[str, str]:
    """A column name for each field. Column names ignore case, so a field whose name is taken gets a number: ``Name_2``."""
    used, found = {t.lower() for t in taken}, {}
    for name in names:
        n, free = 1, name
        while free.lower() in used:
            n, free = n + 1, f"{name}_{n + 1}"
        used.add(free.lower())
        found[name] = free
    return found


def type_records(records: DataFrame, typing: EntityTyping, extra: Sequence[tuple[str, str]] = (), keep: Sequence[str] = ("partition", "offset", "pos"), record: str = "record") -> DataFrame:
    """Typed columns of each record, then ``extra`` pass-through fields with their types (see :func:`free_names`)."""
    r = F.col(record)
    cols = [builder(r).alias(name) for name, builder in typing.columns]
    passed = {name: ddl for name, ddl in extra if name not in typing.names and name not in typing.consumed}
    names = free_names(list(passed), [*typing.names, *keep])
    cols += [typed(field(r, name), ddl).alias(names[name]) for name, ddl in passed.items()]
    return records.select(*keep, *cols)


def as_inferred_columns(records: DataFrame, schema: Sequence[tuple[str, str]], keep: Sequence[str] = ("partition", "offset", "pos"), record: str = "record", first: Sequence[str] = ()) -> DataFrame:
    """Every field with its inferred type and no retyping, as the JSON reader stores it."""
    r = F.col(record)
    order = [n for n in first if n in dict(schema)] + [n for n, _ in schema if n not in first]
    types = dict(schema)
    names = free_names(order, keep)
    return records.select(*keep, *[typed(field(r, n), types[n]).alias(names[n]) for n in order])
