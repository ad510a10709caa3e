"""Verdicts on URLs from a list of (host, path) rules.

A rule holds for its host and all subdomains when the URL's path starts with the
rule's path; the longest rule wins. A URL therefore has a few candidate keys:
each suffix of its host with each prefix of its path as long as some rule's path.
The keys are tested against a blocked Bloom filter of the rules (one 64-bit block
per key, four bits in it), and only possible hits go on to an exact hash join
with the rules, which removes the false positives. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filter bits per listed rule, and the greatest number of 64-bit blocks. A longer
#: list keeps that filter; more false positives then reach the exact join.
BITS_PER_RULE = 16
MAX_BLOCKS = 1 << 17


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for NULL or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("host", "path"), F.lit(blocks)).cast("int")


def _mask() -> Column:
    """Four bits of a block, from 24 bits of a second hash."""
    bit = "shiftleft(1L, cast(shiftright(xxhash64(path, host, 1), {}) & 63 as int))"
    return F.expr(" | ".join(bit.format(6 * k) for k in range(4)))


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """One row, column ``bits``: the filter's blocks as an array of longs."""
    listed = rules.select(_block(blocks).alias("block"), _mask().alias("mask"))
    empty = rules.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("mask"))
    filled = listed.unionByName(empty).groupBy("block").agg(F.bit_or("mask").alias("mask"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "mask")))
    return filled.agg(F.transform(ordered, lambda b: b["mask"]).alias("bits"))


def url_verdicts(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """``(id, url, host, path, rule, verdict)`` for every row of ``urls``.

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict``. ``rule`` is the
    winning rule as host and path run together, NULL where none holds; the verdict
    is then ``default``, since a URL that no list names is not filtered. Of equally long
    rules the one with the longer host wins, and a rule listed with several verdicts counts as
    the last of them in alphabetical order (``block`` over ``allow``). Rules with a NULL
    in host, path or verdict are ignored.

    NULL URLs and URLs without ``://`` have an empty host and path, and get
    ``default``. Repeated rows are judged alike; other columns are ignored.
    """
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    wanted = rules.count() * BITS_PER_RULE // 64 + 1
    blocks = min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())
    # One row per distinct path length, at most as many as the longest path has characters.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]

    judged = urls.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"))
    judged = judged.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not lengths:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    names = judged.select("host", "path").where(F.col("host") != "").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    keys = names.select(F.col("host").alias("full_host"), F.col("path").alias("full_path"), F.explode(suffixes).alias("host"))
    keys = keys.withColumn("length", F.explode(F.array(*[F.lit(n) for n in sorted(lengths)]))).where(F.col("length") <= F.length("full_path"))
    keys = keys.withColumn("path", F.expr("left(full_path, length)"))
    bits = bloom_filter(rules, blocks).scalar()
    possible = keys.withColumns({"mask": _mask(), "held": F.get(bits, _block(blocks))}).where(F.col("held").bitwiseAND(F.col("mask")) == F.col("mask"))

    exact = possible.select("full_host", "full_path", "host", "path").join(rules, ["host", "path"])
    rank = F.struct(F.length("host") + F.length("path"), F.length("host"))
    best = exact.groupBy("full_host", "full_path").agg(F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), rank).alias("best"))
    on = (F.col("host") == F.col("full_host")) & (F.col("path") == F.col("full_path"))
    return judged.join(best, on, "left").select(
        "id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
