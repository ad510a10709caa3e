"""What the upstream lists now, compared with the records that the topics hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.records import canonical_json, canonical_variant, decode_payload, record_variants

#: Fields whose value may come as JSON or as text that holds it.
EMBEDDED = ("elevation", "height", "geometry")


def string_id(record: Column) -> Column:
    """A record's ``_id`` if it is a JSON string, else NULL."""
    value = F.try_variant_get(record, "$._id", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def field_values(record: Column) -> Column:
    """A record's top-level fields with the canonical text of their values; those that are null are left out."""

    def value(name: Column, v: Column) -> Column:
        spelt = F.when(name.isin(*EMBEDDED), canonical_json(F.try_variant_get(v, "$", "string")))
        return F.nullif(F.coalesce(spelt, canonical_variant(v)), F.lit("null"))

    values = F.transform_values(F.try_variant_get(record, "$", "map<string,variant>"), value)
    return F.map_filter(values, lambda _, v: v.isNotNull())


def stored_records(messages: DataFrame) -> DataFrame:
    """``(topic, _id, fields)``: the latest record of every ``_id`` by time, partition, offset and position."""
    bodies = messages.groupBy("topic", "value").agg(F.max(F.struct("timestamp", "partition", "offset")).alias("last"))
    records = bodies.select("topic", "last", F.posexplode(record_variants(decode_payload("value"))).alias("pos", "record"))
    records = records.select("topic", string_id(F.col("record")).alias("_id"), "last", "pos", F.to_json("record").alias("text")).where(F.col("_id").isNotNull())
    latest = records.groupBy("topic", "_id").agg(F.max_by("text", F.struct("last", "pos")).alias("text"))
    return latest.select("topic", "_id", field_values(F.try_parse_json("text")).alias("fields"))


def upstream_reconciliation(listed: DataFrame, messages: DataFrame) -> DataFrame:
    """``(entity, _id, state, fields)`` for every entity that only one side has, or whose fields differ.

    ``listed`` holds ``entity, listing, page, position, item`` rows; of a repeated ``_id`` the last counts.
    Values compare as JSON: key order and the spelling of numbers do not matter, and a missing field equals null.
    """
    place = F.struct("listing", "page", "position")
    known = listed.select("entity", string_id(F.col("item")).alias("_id"), place.alias("place"), F.to_json("item").alias("text")).where(F.col("_id").isNotNull())
    known = known.groupBy("entity", "_id").agg(F.max_by("text", "place").alias("text"))
    known = known.select("entity", "_id", field_values(F.try_parse_json("text")).alias("now"))
    held = stored_records(messages).select(F.regexp_replace("topic", r"^feed\.", "").alias("entity"), "_id", F.col("fields").alias("then"))
    both = known.join(held, ["entity", "_id"], "full_outer")
    names = F.array_sort(F.array_union(F.map_keys("now"), F.map_keys("then")))
    differ = F.filter(names, lambda n: ~F.element_at("now", n).eqNullSafe(F.element_at("then", n)))
    state = F.when(F.col("now").isNull(), "not_listed").when(F.col("then").isNull(), "not_stored").otherwise("changed")
    found = both.select("entity", "_id", state.alias("state"), F.coalesce(differ, F.array().cast("array<string>")).alias("fields"))
    return found.where((F.col("state") != "changed") | (F.size("fields") > 0))
