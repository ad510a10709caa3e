"""Fixity audit of WARC replicas by Merkle trees over record offsets.

Every record is hashed. A node of the first level hashes the records that begin in one
range of ``SPAN`` bytes, in order of offset; each higher level joins ``FANOUT`` ranges, up to one
root per file. Ranges follow from offsets alone, so replicas are hashed apart from each
other, and a record lost or added changes only its own branch as long as the others keep their offsets.
Where it moves the records behind it, as in a file written anew, those count as damaged too.

An audit compares the roots, then the children of differing nodes only, level by
level, down to the records. Records are read once, to hash them; comparing equal files costs one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import stored

SPAN = 1 << 16
FANOUT = 16


def warc_record(url: Column, body: Column) -> Column:
    """The text of a WARC resource record; NULL address and body are written as empty."""
    body = F.coalesce(body, F.lit(""))
    head = "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "
    return F.concat(
        F.lit(head), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n")
    )


def record_hashes(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", per_file: int = 1000) -> DataFrame:
    """``(file, offset, length, id, hash)``: pages laid out as records of WARC files, in order of id.

    A file takes the ids of one range of ``per_file``. Pages with a NULL id go to file -1. Repeated rows
    are records of their own.
    """
    record = warc_record(F.col(f"`{url_col}`"), F.col(f"`{body_col}`"))
    hashed = pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.sha2(record, 256).alias("hash"), F.octet_length(record).cast("long").alias("length"))
    hashed = hashed.withColumn("file", F.coalesce(F.floor(F.col("id") / per_file), F.lit(-1)).cast("long"))
    before = Window.partitionBy("file").orderBy("id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "id", "hash")


def _join_hashes(nodes: DataFrame, range_of: Column) -> DataFrame:
    parts = F.array_sort(F.collect_list(F.struct("place", "hash")))
    text = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["place"].cast("string"), p["hash"])), ",")
    return nodes.groupBy("file", range_of.alias("up")).agg(F.sha2(text, 256).alias("hash")).withColumnRenamed("up", "place")


def merkle_levels(records: DataFrame, levels: int) -> list[DataFrame]:
    """Tables ``(file, place, hash)`` from the records (``place`` is the offset) up to the roots."""
    nodes = [stored(_join_hashes(records.select("file", F.col("offset").alias("place"), "hash"), F.col("place")), "records")]
    for level in range(levels):
        nodes.append(stored(_join_hashes(nodes[-1], F.floor(F.col("place") / (FANOUT if level else SPAN)).cast("long")), "ranges"))
    return nodes


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """``(file, offset, status)`` of every record that differs between two replicas.

    Both have ``file``, ``offset`` and ``hash`` per record. ``status`` is ``changed``, ``missing`` (only
    in the first) or ``extra`` (only in the second). Several records at one offset
    count as one. Empty replicas are equal.
    """
    furthest = max(r.agg(F.max("offset")).first()[0] or 0 for r in (first, second))
    levels, reach = 1, SPAN
    while reach <= furthest:
        levels, reach = levels + 1, reach * FANOUT
    trees = [merkle_levels(r, levels) for r in (first, second)]
    suspects = None
    for level in range(levels, -1, -1):
        sides = [tree[level] for tree in trees]
        if suspects is not None:
            up = F.floor(F.col("place") / (FANOUT if level else SPAN)).cast("long")  # the node above
            on = (F.col("file") == F.col("in_file")) & (up == F.col("in_place"))
            sides = [s.join(suspects, on, "left_semi") for s in sides]
        a, b = sides[0].withColumnRenamed("hash", "a"), sides[1].withColumnRenamed("hash", "b")
        differing = a.join(b, ["file", "place"], "full").where(~F.col("a").eqNullSafe(F.col("b")))
        suspects = stored(differing, "differing").withColumnsRenamed({"file": "in_file", "place": "in_place"})
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return suspects.select(F.col("in_file").alias("file"), F.col("in_place").alias("offset"), status.alias("status"))
