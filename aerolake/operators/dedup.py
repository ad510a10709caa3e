"""Deduplication operators.

Both are hash aggregates with partial (map-side) aggregation, so a key that
carries a third of all rows is reduced to one row per input partition before
the shuffle; no window puts a hot key into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_content(messages: DataFrame, value: str = "value", order: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per distinct ``value``, with the smallest ``order`` among its rows.

    Values are compared exactly as stored (bytes for a binary column), so
    differently spaced texts stay distinct and NULL values form one row.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    # The aggregate is sort-based (its buffer is a struct). Grouping on a 64-bit
    # hash ahead of the value gives the sort a decisive prefix, where message
    # bodies often share their first bytes; the value itself keeps equality exact.
    grouped = messages.groupBy(F.xxhash64(value).alias("_h"), value).agg(first)
    return grouped.select(value, *[F.col(f"_first.{c}").alias(c) for c in order])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], drop_order: bool = False) -> DataFrame:
    """Keep, per key, the whole row that comes first by ``order``.

    Keys compare exactly; NULL keys form one group. ``order`` must be unique
    within a key for the result to be deterministic.
    """
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    out = df.groupBy(*keys).agg(F.min_by(row, rank).alias("_row")).select("_row.*")
    if drop_order:
        out = out.drop(*order)
    return out


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], drop_order: bool = False) -> DataFrame:
    """Keep, per key, the whole row that comes last by ``order``."""
    cols = df.columns
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    rank = F.struct(*[F.col(c) for c in order])
    out = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row")).select("_row.*")
    if drop_order:
        out = out.drop(*order)
    return out
