"""Ordered scans within keys, split into buckets so no key lands in one task.

A plain ``lag`` or running ``max`` over ``Window.partitionBy(key)`` sorts
each key's rows in a single task; a key holding a third of the data would
then hold up the whole job. :func:`previous_value` range-partitions rows on
(key, order) so a hot key spreads over many tasks and carries the last row
of each partition over to the next. Partition bounds are sampled, so the partitioned
rows are checkpointed before anything is summarised from them: every step sees the
same partitions. :func:`max_before` splits each key by a
bucket of bounded size (such as an offset range), scans inside each (key,
bucket), and carries a per-bucket maximum across buckets. Results equal a
single scan over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import checkpoint_dir


def _in_ranges(df: DataFrame, partitions: int, order: Sequence) -> DataFrame:
    """``df`` cut into ranges of ``order``, numbered in ``_pid``, and checkpointed."""
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(partitions, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str = "previous", partitions: int | None = None, descending: bool = False) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key by ``order``, and ``has_<out>``.

    With ``descending=True`` the order is reversed, giving the next row's value.

    Exact copies (equal keys and order columns) are kept once. Rows are then
    range-partitioned on (keys, order), which splits even one huge key evenly
    across tasks; ``lag`` runs inside each range partition, and the first row
    of a partition takes the last row of the partition before it from a
    summary of one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, *order]
    sort_exprs = [F.col(k) for k in keys] + [F.col(c).desc() if descending else F.col(c) for c in order]
    d = df.dropDuplicates(sort_cols)
    d = _in_ranges(d, n, sort_exprs)
    w = Window.partitionBy("_pid").orderBy(*sort_exprs)
    tagged = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], F.col(value).alias("v"))
    d = d.withColumn("_prev_in", F.lag(tagged, 1).over(w)).withColumn("_first_in", F.row_number().over(w) == 1)
    if descending:
        # The last row of a partition has its greatest key and, within that
        # key, the least order value.
        per_key = d.groupBy("_pid", *keys).agg(F.min_by(tagged, F.struct(*order)).alias("_last_k"))
        last = per_key.groupBy("_pid").agg(F.max_by("_last_k", F.struct(*keys)).alias("_last"))
    else:
        last = d.groupBy("_pid").agg(F.max_by(tagged, F.struct(*sort_cols)).alias("_last"))
    # One row per partition: a single ordered window over them is small.
    carry = last.select(
        F.col("_pid").alias("_cpid"), F.lag("_last", 1).over(Window.orderBy("_pid")).alias("_carry")
    )
    j = d.join(F.broadcast(carry), F.col("_pid") == F.col("_cpid"), "left")
    cand = F.when(F.col("_first_in"), F.col("_carry")).otherwise(F.col("_prev_in"))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & cand[f"k{i}"].eqNullSafe(F.col(k))
    has = cand.isNotNull() & same
    return j.withColumn(out, F.when(has, cand["v"])).withColumn(f"has_{out}", has).drop(
        "_pid", "_prev_in", "_first_in", "_cpid", "_carry"
    )


def max_before(df: DataFrame, keys: Sequence[str], bucket: Column, order: Column, value: str, out: str = "high") -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key by ``order``.

    Rows with an equal ``order`` are not earlier. NULL for a key's first row.
    """
    d = df.withColumn("_b", bucket).withColumn("_o", order)
    w_in = Window.partitionBy(*keys, "_b").orderBy("_o").rangeBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_max_in", F.max(value).over(w_in))
    per = d.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    w_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, "_b", F.max("_bmax").over(w_b).alias("_carry"))
    carry = carry.withColumnsRenamed({**{k: f"_ck_{k}" for k in keys}, "_b": "_cb"})
    on = [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys] + [F.col("_b") == F.col("_cb")]
    j = d.join(carry, on, "left")
    high = F.greatest(F.col("_max_in"), F.col("_carry"))
    return j.withColumn(out, high).drop("_b", "_o", "_max_in", "_carry", "_cb", *[f"_ck_{k}" for k in keys])


def number_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "n", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``out``, of type ``kind``: the 1-based position of each row within its key by ``order``.

    Equal to ``row_number()`` over ``Window.partitionBy(keys).orderBy(order)``
    when ``order`` is unique within a key, but rows are range-partitioned on
    (keys, order) so a huge key is numbered by many tasks: each task numbers
    its rows, then adds the count of the same key's rows in earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*keys, *order]
    d = _in_ranges(df, n, sort_cols)
    d = d.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *keys).orderBy(*order)))
    counts = d.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_c"))
    before = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*[F.col(k).alias(f"_ok_{k}") for k in keys], F.col("_pid").alias("_opid"), F.coalesce(before, F.lit(0)).alias("_before"))
    on = [F.col(k).eqNullSafe(F.col(f"_ok_{k}")) for k in keys] + [F.col("_pid") == F.col("_opid")]
    j = d.join(offsets, on, "left")
    return j.withColumn(out, (F.col("_local") + F.col("_before")).cast(kind)).drop(
        "_pid", "_local", "_opid", "_before", *[f"_ok_{k}" for k in keys]
    )
