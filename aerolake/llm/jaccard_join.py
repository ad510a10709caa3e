"""Exact Jaccard self-join of shingled texts by universe partition.

Every text becomes the set of its distinct word shingles (64-bit hashes). Two
sets of similarity ``percent`` / 100 or more and at most ``u`` shingles differ in
at most ``(100 - percent) * 2u / (100 + percent)`` shingles. The universe of
hashes is cut into ranges (segments), a number fixed for each band of set sizes,
and a set is indexed by what it holds in each segment:

* exact segments: with more segments than possible differences, similar sets
  hold the same subset in some segment. ``spare`` further segments raise that to
  ``spare + 1`` equal subsets, so a pair with fewer is dropped unread, and a set may
  leave out up to ``spare`` subsets that very many sets hold (empty ones, common
  passages);
* one-deletion neighbourhoods: with half as many segments, similar sets differ by
  at most one shingle in some segment, so they share the segment's subset or one
  of the subsets left when one shingle is taken away.

Each size band gets the cheaper of the two by an estimate of rows written and of
sets met by chance. A set joins its own band, and the next band when a larger
partner could lie there.

Candidate pairs are merged into families (mostly a text and its near copies).
Every family is then compared exactly, block against block, by products of
shingle incidence matrices, so that thousands of near copies cost neither a row
per pair nor a task of their own. Equal sets are collapsed before all that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.labelled import select_ids
from aerolake.llm.memory import releasing
from aerolake.llm.spanning import least_linked
from aerolake.llm.text_hash import mix, shingle_sets
from aerolake.operators.components import component_stars
from aerolake.session import stored

#: Sets that a signature may join before it counts as common.
COMMON = 32
#: Members of a family in one block; a task compares two blocks.
BLOCK = 512
#: Shingle columns of an incidence matrix held at a time.
COLUMNS = 8192

_ORDER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Band:
    """How sets of up to ``size`` shingles are indexed."""

    size: int
    segments: int
    spare: int
    deletions: bool


def plan_bands(percent: int, largest: int = 1 << 33) -> list[Band]:
    """The size bands and, for each, the cheaper way to index it.

    A signature over ``k`` shingles is taken to cost one row plus ``100 * exp(-k)``
    sets met by chance.
    """
    bands, size = [], 1
    cost = lambda rows, held: rows * (1 + 100 * math.exp(-held))
    while True:
        differences = (100 - percent) * 2 * size // (100 + percent)
        spare = 1 + differences // 8 if differences else 0
        exact, halved = differences + 1 + spare, differences // 2 + 1
        deletions = bool(differences) and cost(halved + size, size / halved - 1) < cost(exact, size / exact)
        bands.append(Band(size, halved, 0, True) if deletions else Band(size, exact, spare, False))
        if size >= largest:
            return bands
        size = max(size + 1, math.floor(size * max(1.5, 100 / percent)))


class SetIndex:
    """Signatures of shingle sets; the low six bits of each name its size band."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bands = plan_bands(percent)
        self.sizes = np.array([b.size for b in self.bands])
        self._cuts: dict[int, np.ndarray] = {}

    def _bounds(self, band: int) -> np.ndarray:
        if band not in self._cuts:
            m = self.bands[band].segments
            self._cuts[band] = np.array([(i << 64) // m for i in range(m)], dtype=np.uint64)
        return self._cuts[band]

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Signatures of a sorted set, in its own band and where needed the next."""
        n = len(shingles)
        if not n:
            return np.zeros(0, dtype=np.int64)
        own = int(np.searchsorted(self.sizes, n))
        values = mix(shingles ^ _ORDER)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
        out = []
        for band in (own, own + 1) if 100 * n // self.percent > self.sizes[own] else (own,):
            cuts = np.append(np.searchsorted(shingles, self._bounds(band)), n)
            subsets = sums[cuts[1:]] - sums[cuts[:-1]]
            places = np.arange(len(subsets), dtype=np.uint64) * _ORDER + np.uint64(band)
            found = mix(subsets + places)
            if self.bands[band].deletions:
                segment = np.repeat(np.arange(len(subsets)), np.diff(cuts))
                found = np.unique(np.concatenate((found, mix(subsets[segment] - values + places[segment]))))
            out.append((found & ~np.uint64(63)) | np.uint64(band))
        return np.concatenate(out).view(np.int64)


def _describe(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``(id, n, digest, signatures)`` per document; ``digest`` is equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SetIndex(percent)
        for batch in batches:
            sizes, digests, found = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                digests.append(b"".join(int(x.sum()).to_bytes(8, "little") for x in (mix(shingles), mix(shingles ^ _ORDER))))
                found.append(index.signatures(shingles))
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            flat = pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))
            lists = pa.ListArray.from_arrays(pa.array(bounds), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists], ["id", "n", "digest", "signatures"]
            )

    slim = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return slim.mapInArrow(releasing(run), "id long, n long, digest binary, signatures array<long>")


def _most_differences(sizes: Column, percent: int) -> Column:
    """In how many shingles two similar sets can differ, from the sum of their sizes."""
    return F.floor((100 - percent) * sizes / (100 + percent))


def _shared_signatures(described: DataFrame, percent: int) -> DataFrame:
    """``(signature, id, size, first, n, commons, segments)``: signatures worth joining on.

    Only signatures of two or more sets stay. A set of ``n`` shingles has a known number of
    equal ones with every similar set, so a set with fewer shared ones has no
    partner. A set whose common signatures are fewer than that leaves them out:
    one that is not common is left for every partner. Sets with more common ones keep them
    all, as their partners then do. ``segments`` is 0 for bands indexed by deletions, where one equal signature will do.
    """
    bands = plan_bands(percent)
    segments = F.array(*[F.lit(0 if b.deletions else b.segments) for b in bands])
    largest = F.array(*[F.lit(b.size) for b in bands])
    band = F.col("signature").bitwiseAND(63).cast("int")
    rows = described.select("id", F.explode("signatures").alias("signature"))
    holders = Window.partitionBy("signature")
    shared = rows.select("signature", "id", F.count(F.lit(1)).over(holders).alias("size"), F.min("id").over(holders).alias("first"))
    shared = stored(shared.where(F.col("size") > 1), "signatures")
    per_set = shared.groupBy(F.col("id").alias("of"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(F.col("size") > COMMON).alias("commons")
    )
    per_set = per_set.join(described.select(F.col("id").alias("set_id"), "n"), F.col("of") == F.col("set_id"))
    partner = F.least(largest[F.col("band")], F.floor(100 * F.col("n") / percent))
    equal = F.greatest(F.lit(1), segments[F.col("band")] - _most_differences(F.col("n") + partner, percent))
    per_set = per_set.withColumns({"segments": segments[F.col("band")], "equal": equal}).where(F.col("shared") >= F.col("equal"))
    joined = shared.join(per_set, (F.col("id") == F.col("of")) & (band == F.col("band")))
    joined = joined.where((F.col("size") <= COMMON) | (F.col("commons") >= F.col("equal")))
    return joined.select("signature", "id", "size", "first", "n", "commons", "segments")


def _candidate_links(shared: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: the pairs of small signature groups that have enough equal segments for
    their sizes, and the members of large groups linked to the group's first."""
    small = shared.where(F.col("size") <= COMMON)
    other = small.select(F.col("signature").alias("same"), F.col("id").alias("dst"), F.col("commons").alias("dst_commons"), F.col("n").alias("dst_n"))
    pairs = small.join(other, (F.col("signature") == F.col("same")) & (F.col("id") < F.col("dst")))
    pairs = pairs.where(100 * F.least("n", "dst_n") >= percent * F.greatest("n", "dst_n"))
    pairs = pairs.groupBy(F.col("id").alias("src"), "dst", F.col("signature").bitwiseAND(63).alias("band")).agg(
        F.count(F.lit(1)).alias("equal"),
        F.min(F.col("segments") - _most_differences(F.col("n") + F.col("dst_n"), percent)).alias("needed"),
        F.min(F.least("commons", "dst_commons")).alias("left_out"),
    )
    pairs = pairs.where(F.col("equal") + F.col("left_out") >= F.col("needed")).select("src", "dst")
    return pairs.unionByName(shared.where(F.col("size") > COMMON).select(F.col("first").alias("src"), F.col("id").alias("dst")))


def _similar(sets: list[np.ndarray], ids: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the sets marked ``left`` and those marked ``right``.

    Intersections are counted by products of 0/1 matrices over the shingles that
    at least two sets hold.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.float64)
    for start in range(0, int(several.sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        matrix = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        matrix[owner[a:b], column[a:b] - start] = 1
        common += matrix[left] @ matrix[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    i, j = np.nonzero((100 * common >= percent * union) & (ids[left][:, None] != ids[right][None, :]))
    return left[i], right[j]


def _compare_families(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links that connect exactly what similar pairs connect, family by family."""
    counts = families.groupBy(F.col("family").alias("of")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = families.join(counts, F.col("family") == F.col("of")).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("id", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    full = placed.join(sets.withColumnRenamed("id", "set_id"), F.col("id") == F.col("set_id")).drop("set_id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, block = group["id"].to_numpy(), group["block"].to_numpy()
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        held = [np.frombuffer(x, dtype=np.uint64) for x in group["shingles"]]
        a, b = _similar(held, ids, np.flatnonzero(block == low), np.flatnonzero(block == high), percent)
        root = least_linked(len(ids), a, b)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"src": ids[linked], "dst": ids[root[linked]]})

    return full.groupBy("family", "low", "high").applyInPandas(compare, "src long, dst long")


def _shingles_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(id, shingles)`` of the documents listed in ``ids``, hashed again from their texts."""
    slim = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    slim = select_ids(slim, ids.select("id"), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    return slim.mapInArrow(releasing(run), "id long, shingles binary")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component)`` for every row of ``docs``.

    ``component`` is the least id reachable over pairs whose sets of distinct
    ``width``-word shingles have 100 * intersection >= ``percent`` * union. No such
    link is missed, whatever the size of a group of copies.

    A text with fewer than ``width`` words has its word sequence as its only
    shingle. NULL, empty and blank texts have no shingles and link with nothing.
    Repeated rows give repeated result rows; rows with a NULL id keep a NULL
    component. Other columns are ignored. An empty table gives an empty result.
    """
    described = stored(_describe(docs, id_col, text_col, width, percent), "shingle-index")
    filled = described.where((F.col("n") > 0) & F.col("id").isNotNull())
    equal = filled.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "of")
    first = filled.join(equal.select("first").distinct(), F.col("id") == F.col("first"), "left_semi")
    candidates = component_stars(_candidate_links(_shared_signatures(first, percent), percent))
    roots = candidates.select(F.col("dst").alias("id"), F.col("dst").alias("family")).distinct()
    families = stored(candidates.select(F.col("src").alias("id"), F.col("dst").alias("family")).unionByName(roots), "families")
    sets = _shingles_of(docs, families, id_col, text_col, width)
    links = component_stars(stored(_compare_families(families, sets, percent), "links"))
    vertex = equal.join(links, F.col("first") == F.col("src"), "left").select("of", F.coalesce("dst", "first").alias("least"))
    slim = described.select("id", "n", F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("digest")).alias("digest"))
    joined = slim.join(vertex, F.col("digest") == F.col("of"), "left")
    return joined.select("id", F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component"))
