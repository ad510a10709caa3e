"""Near-duplicate embeddings through a pivot-permutation index.

Pivots come from a bounded sample of vectors. They lie apart, so a large group of near
copies has one pivot, not many between which its members would scatter. Every vector is described by its
``NEAREST`` nearest pivots in order, and is entered in the inverted list of each of them. Vectors
closer than the threshold see the pivots in nearly the same order, so they share
several lists: a pair is a candidate when it shares at least ``SHARED`` pivots, and
its cosine is then computed in double precision. Only vectors with the same
label and number of components are compared.

A list is compared inside a task, long ones block against block. A pair that
shares several lists is counted in the list of its lowest shared pivot alone; pivots of crowded places are the
lowest, so a large group meets itself in one list and is not compared again in others. Tasks return a
count per vector and the links that keep its neighbours connected, not every pair, so
thousands of near copies stay cheap to store and shuffle. Equal vectors are collapsed first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.spanning import least_linked
from aerolake.operators.components import component_stars
from aerolake.session import stored

#: Pivots that describe a vector, and how many a candidate pair shares.
NEAREST = 10
SHARED = 2
#: The least and greatest size of the sample for pivots; between them, twice the square root of the number of vectors.
FEWEST_PIVOTS, MOST_PIVOTS = 64, 8192
#: Vectors of a list in one block; a task compares two blocks.
BLOCK = 1024


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(id, label, vector)`` with components as the bytes of doubles; NULL where a vector links with nothing."""
    slim = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("string").alias("label"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for label, vector in zip(batch.column(1), batch.column(2)):
                x = vector.values.to_numpy(zero_copy_only=False) if label.is_valid and vector.is_valid else np.zeros(0)
                out.append(x.astype("<f8").tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], ["id", "label", "vector"])

    return slim.mapInArrow(run, "id long, label string, vector binary")


def _unit(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), dtype="<f8").reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _apart(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Unit vectors of ``sample`` more than twice the angle of ``threshold`` apart, those in crowded places first."""
    free, chosen, crowd = np.ones(len(sample), dtype=bool), [], []
    for k in range(len(sample)):
        if free[k]:
            near = free & (sample @ sample[k] >= 2 * threshold**2 - 1)
            near[k] = True
            free &= ~near
            chosen.append(k)
            crowd.append(near.sum())
    return sample[np.array(chosen)[np.argsort(-np.array(crowd), kind="stable")]]


def _choose_pivots(classes: DataFrame, count: int, threshold: float) -> dict[int, np.ndarray]:
    """Pivots by their number of bytes. The rows with the least hashes are sampled, so reruns agree."""
    wanted = int(min(MOST_PIVOTS, max(FEWEST_PIVOTS, 2 * math.sqrt(count))))
    rows = classes.select("vector").orderBy(F.xxhash64("vector", F.lit(1)), "vector").limit(wanted).collect()
    by_size: dict[int, list[bytes]] = {}
    for r in rows:
        by_size.setdefault(len(r["vector"]), []).append(bytes(r["vector"]))
    return {size: _apart(_unit(found), threshold) for size, found in by_size.items()}


def _postings(classes: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``(id, label, copies, vector, nearest, pivot)``: a row for each list that a vector is in.

    Vectors of a length that no pivot has are all in list 0.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                if size in pivots and len(pivots[size]) > NEAREST:
                    closeness = _unit(list(part["vector"])) @ pivots[size].T
                    near = np.argpartition(-closeness, NEAREST, axis=1)[:, :NEAREST]
                    order = np.argsort(-np.take_along_axis(closeness, near, axis=1), axis=1)
                    near = np.take_along_axis(near, order, axis=1)
                else:
                    near = np.zeros((len(part), 1), dtype=np.int64)
                yield part.assign(nearest=list(near.astype(np.int32)))

    described = classes.mapInPandas(run, "id long, label string, copies long, vector binary, nearest array<int>")
    return described.withColumn("pivot", F.explode("nearest"))


def _deal_blocks(postings: DataFrame) -> DataFrame:
    """``postings`` once for each pair of blocks ``low`` and ``high`` that a vector's ``block`` is in.

    Vectors of a list whose lowest pivot is the same form blocks of their own where they fill one. Such
    blocks are compared with each other only in the list of that pivot.
    """
    key = ["label", "bytes", "pivot"]
    postings = postings.withColumns({"bytes": F.length("vector"), "home": F.array_min("nearest")})
    homes = postings.groupBy(*key, "home").agg(F.count(F.lit(1)).alias("n"))
    crowds = homes.groupBy(*key, F.when(F.col("n") > BLOCK, F.col("home")).otherwise(-1).alias("crowd")).agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    lists = crowds.groupBy(F.col("label").alias("of"), F.col("bytes").alias("size"), F.col("pivot").alias("at")).agg(
        F.map_from_entries(F.collect_list(F.struct("crowd", "blocks"))).alias("blocks")
    )
    dealt = postings.join(lists, (F.col("label") == F.col("of")) & (F.col("bytes") == F.col("size")) & (F.col("pivot") == F.col("at")))
    dealt = dealt.withColumn("crowd", F.when(F.map_contains_key("blocks", F.col("home")), F.col("home")).otherwise(-1))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id"), F.col("blocks")[F.col("crowd")]))
    dealt = dealt.select("*", F.explode("blocks").alias("other_crowd", "other_blocks"))
    dealt = dealt.where((F.col("crowd") != F.col("other_crowd")) | (F.col("crowd") == -1) | (F.col("crowd") == F.col("pivot")))
    dealt = dealt.withColumn("other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)))
    number = lambda crowd, part: (F.col(crowd) + 1) * F.lit(1 << 32) + F.col(part)
    dealt = dealt.withColumns({"block": number("crowd", "part"), "other": number("other_crowd", "other_part")})
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def _links_of(left: np.ndarray, right: np.ndarray, unit: np.ndarray, near: np.ndarray, pivot: int, threshold: float) -> np.ndarray:
    """Which pairs ``left`` x ``right`` are candidates, belong to this list and reach the threshold."""
    names, place = np.unique(near, return_inverse=True)
    holds = np.zeros((len(near), len(names)), dtype=np.float32)
    np.put_along_axis(holds, place.reshape(near.shape), 1, axis=1)
    lower = int(np.searchsorted(names, pivot))
    shared = holds[left] @ holds[right].T
    earlier = holds[left, :lower] @ holds[right, :lower].T
    found = (shared >= min(SHARED, near.shape[1])) & (earlier == 0)
    return found & (unit[left] @ unit[right].T >= threshold)


def linked_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(id, n_links, component)`` for every row of ``vectors``.

    ``n_links`` counts the other rows found with an equal label and a cosine of at least
    ``threshold``; ``component`` is the least id reachable over such links. Every
    link reported is exact; the index finds over 99% of those there are (see the tests).

    Vectors that are NULL, empty, zero, or hold a NULL or non-finite component, and
    those with a NULL label, link with nothing. Repeated rows link with each other. Other columns
    are ignored, and an empty table gives an empty result.
    """
    usable = stored(_usable(vectors, id_col, vector_col, label_col), "vectors")
    classes = usable.where(F.col("vector").isNotNull()).groupBy("label", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes.where(F.col("first").isNotNull()).select(F.col("first").alias("id"), "label", "copies", "vector"), "vector-classes")
    postings = stored(_postings(classes, _choose_pivots(classes, classes.count(), threshold)), "pivot-lists")

    dealt = _deal_blocks(postings)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        close = _links_of(left, right, _unit(list(group["vector"])), np.stack(group["nearest"].to_numpy()), int(group["pivot"].iloc[0]), threshold)
        if low == high:
            np.fill_diagonal(close, False)
        count = np.zeros(len(ids), np.int64)
        count[left] += close @ copies[right]
        if low != high:
            count[right] += copies[left] @ close
        a, b = np.nonzero(close)
        root = least_linked(len(ids), left[a], right[b])
        linked = np.flatnonzero(count)
        return pd.DataFrame({"src": ids[linked], "dst": ids[root[linked]], "links": count[linked]})

    found = dealt.select("id", "label", "bytes", "pivot", "low", "high", "block", "copies", "vector", "nearest")
    found = stored(found.groupBy("label", "bytes", "pivot", "low", "high").applyInPandas(compare, "src long, dst long, links long"), "vector-links")
    counts = found.groupBy(F.col("src").alias("counted")).agg(F.sum("links").alias("links"))
    stars = component_stars(found)
    per_class = classes.join(counts, F.col("id") == F.col("counted"), "left").join(stars, F.col("id") == F.col("src"), "left")
    per_class = per_class.select(
        F.col("label").alias("of"), F.col("vector").alias("same"), F.coalesce("dst", "id").alias("least"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n")
    )
    joined = usable.join(per_class, (F.col("label") == F.col("of")) & (F.col("vector") == F.col("same")), "left")
    return joined.select("id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("least", "id").alias("component"))
