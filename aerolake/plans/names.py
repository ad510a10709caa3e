"""Names that deduplication by name kept apart although they are probably meant to be the same."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.operators.components import connected_components
from aerolake.operators.misspelt import misspelling_links
from aerolake.session import stored


def misspelt_name_groups(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(entity, country, name, group_name, group_size)`` of every name with another one like it.

    ``tables`` holds the typed table of each entity. Within an entity and country, names are
    linked if they are equal but for case and spaces, or one typing error apart; names with different digits
    are numbered on purpose and never linked. A group is all that is linked, named after its least name.
    """
    rows = None
    for entity, table in tables.items():
        country = F.nullif(F.upper(F.trim("country")), F.lit(""))
        found = table.select(F.lit(entity).alias("entity"), country.alias("country"), "name")
        rows = found if rows is None else rows.unionByName(found)
    text = F.regexp_replace(F.trim(F.lower("name")), " +", " ")
    digits = F.regexp_replace("name", "[^0-9]", "")
    scope = F.concat_ws("/", "entity", F.coalesce("country", F.lit("")), digits)
    named = rows.withColumns({"text": text, "scope": scope}).where(F.col("text") != "")
    named = stored(named.withColumn("id", F.concat_ws("/", "scope", "text")), "names")
    texts = named.select("scope", "text", "id").distinct()
    groups = connected_components(texts, misspelling_links(texts)).withColumnRenamed("id", "of")
    grouped = named.join(groups, F.col("id") == F.col("of"))
    sizes = grouped.groupBy(F.col("component").alias("group")).agg(F.min("name").alias("group_name"), F.count(F.lit(1)).alias("group_size"))
    found = grouped.join(sizes.where(F.col("group_size") > 1), F.col("component") == F.col("group"))
    return found.select("entity", "country", "name", "group_name", "group_size")
