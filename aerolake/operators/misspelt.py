"""Texts that are equal or one typing error apart, found by joins on equal keys.

No two texts are compared. One error leaves a trace that both texts share: a replaced character
leaves the same rest at the same place, a missing one makes the longer text without it equal to the shorter, and two swapped
ones are equal once swapped back. Each trace is a join key, so the work grows with the
length of the texts and not with the number of their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _places(text: Column, fewer: int = 0) -> Column:
    """The places of a text's characters from 1 on; none for a text of up to ``fewer``."""
    return F.when(F.length(text) > fewer, F.sequence(F.lit(1), F.length(text) - fewer)).otherwise(F.array().cast("array<int>"))


def _from(text: Column, place: Column) -> Column:
    return F.substring(text, place, F.length(text))


def misspelling_links(texts: DataFrame) -> DataFrame:
    """``(src, dst)`` links between ``id`` rows of one ``scope`` whose ``text`` differs by one typing error.

    An error is one character inserted, removed or replaced, or two neighbours swapped. Rows must be distinct
    in ``scope`` and ``text``. Replacements link every text to the least ``id`` with the same rest, so texts one
    replacement apart may be linked through another one that is one apart from both.
    """
    text = F.col("text")

    def keyed(traces: Column) -> DataFrame:
        traced = texts.select("scope", "id", F.explode(traces).alias("trace"))
        return traced.select("scope", "id", F.md5(F.encode("trace", "UTF-8")).alias("trace"))

    rest = F.transform(_places(text), lambda k: F.concat(F.substring(text, F.lit(1), k - 1), _from(text, k + 1)))
    placed = F.transform(_places(text), lambda k: F.concat(k.cast("string"), F.lit(":"), F.substring(text, F.lit(1), k - 1), _from(text, k + 1)))
    swapped = F.transform(_places(text, 1), lambda k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.lit(1)), F.substring(text, k, F.lit(1)), _from(text, k + 2)))
    replaced = keyed(placed)
    least = replaced.groupBy("scope", "trace").agg(F.min("id").alias("dst"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    links = replaced.join(least, ["scope", "trace"]).select(F.col("id").alias("src"), "dst")
    whole = texts.select("scope", F.col("id").alias("dst"), F.md5(F.encode("text", "UTF-8")).alias("trace"))
    moved = keyed(F.array_union(rest, swapped)).join(whole, ["scope", "trace"]).select(F.col("id").alias("src"), "dst")
    return links.unionByName(moved).where(F.col("src") != F.col("dst")).distinct()
