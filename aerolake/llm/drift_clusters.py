"""k-means clusters of vectors of whole numbers, with most distances ruled out by geometry.

Each vector keeps its exact squared distance to its own centroid and a lower bound of its
distance to all others. After a round the centroids have moved, and the bound must be loosened by
as much as another centroid can have come nearer. That is at most the length of its move, but
less for most moves: all vectors of a cluster lie in a sphere around its centroid. In the
plane through that centre and the two ends of the move, the move comes nearer to a point of the
sphere only as far as its direction points there, give or take the angle under which the sphere is
seen. Vectors whose own centroid is nearer than the bound stay; all others are compared with
every centroid, exactly.

Centroids live on the driver: their number is a parameter, not a share of the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import stored

#: Components beyond this size count as this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27

#: Up to this size, sums of products of 64 components are exact as doubles.
EXACT = 1 << 22

#: Covers the rounding of bounds, relative to them.
SLACK = 1e-7

STATE = "id long, vector array<int>, cluster int, distance long, bound double"


def whole_vectors(vectors: DataFrame, size: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)``: ``floor(scale * x)`` of each component; only vectors of ``size`` finite components."""
    finite = F.forall("given", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("given"))
    whole = F.transform("given", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return given.where((F.size("given") == size) & finite).select("id", whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Vectors with the smallest SHA-256 of ``seed:id``, in that order; equal ids go by vector, NULL ids last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in chosen], dtype=np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) * np.sqrt(vectors.shape[1] / 64) < EXACT
    x, c = (a.astype(np.float64 if small else np.int64) for a in (vectors, centroids))
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def nearing(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer another centroid can have come to a vector of its sphere.

    ``radius`` is the sphere's, around the cluster's old centroid. Negative where all others went away.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    move = new - old
    length = np.linalg.norm(move, axis=1)
    safe = np.where(length > 0, length, 1)
    towards = old[:, None, :] - old[None, :, :]  # from centroid j (second axis) to centre i
    along = np.einsum("ijk,jk->ij", towards, move) / safe
    far = np.linalg.norm(towards, axis=2)
    # The place on the way from old to new that is nearest to the sphere's centre.
    nearest = np.sqrt(np.maximum(far**2 - along**2, 0) + np.maximum(along - length, 0) ** 2 + np.minimum(along, 0) ** 2)
    seen = np.arcsin(np.clip(radius[:, None] / np.maximum(nearest, 1e-9), 0, 1))
    apart = np.arccos(np.clip(along / np.maximum(far, 1e-9), -1, 1))
    come = np.where(nearest > radius[:, None], length * np.cos(np.maximum(apart - seen, 0)), length)
    np.fill_diagonal(come, -np.inf)
    return (come + SLACK * length).max(axis=1)


def assign(vectors: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None = None) -> DataFrame:
    """``vectors`` with their nearest centroid (the smaller number of equals), the squared distance and the bound.

    With ``loosened``, vectors have those columns from the last round, and only ambiguous ones are compared with
    all centroids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            x = batch.column(1).flatten().to_numpy().reshape(rows, -1).astype(np.int64) if rows else np.zeros((0, centroids.shape[1]), np.int64)
            if loosened is None:
                cluster, distance, bound = np.zeros(rows, np.int32), np.zeros(rows, np.int64), np.zeros(rows)
                unsure = np.arange(rows)
            else:
                cluster = batch.column(2).to_numpy().copy()
                bound = batch.column(4).to_numpy() - loosened[cluster]
                distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
                unsure = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) >= bound * (1 - SLACK))
            found = squared_distances(x[unsure], centroids)
            cluster[unsure] = best = found.argmin(axis=1)
            distance[unsure] = found[np.arange(len(unsure)), best]
            found[np.arange(len(unsure)), best] = np.iinfo(np.int64).max
            bound[unsure] = np.sqrt(found.min(axis=1))
            columns = [batch.column(0), batch.column(1), pa.array(cluster), pa.array(distance), pa.array(bound)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cluster", "distance", "bound"])

    return stored(vectors.mapInArrow(run, STATE), "clusters")


def next_centroids(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids as the floor of their vectors' mean, empty ones unchanged, and the radius of each cluster's sphere."""
    sums = [F.sum(F.get("vector", k).cast("long")).alias(f"s{k}") for k in range(centroids.shape[1])]
    moved, radius = centroids.copy(), np.zeros(len(centroids))
    for r in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("count"), F.max("distance").alias("far"), *sums).collect():
        moved[r["cluster"]] = [r[f"s{k}"] // r["count"] for k in range(centroids.shape[1])]
        radius[r["cluster"]] = np.sqrt(r["far"]) * (1 + SLACK)
    return moved, radius


def drift_clusters(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    Vectors of another length, or with a NULL or non-finite component, are left out. With fewer than ``clusters``
    vectors each is a centroid. Components beyond ``LARGEST`` after scaling count as ``LARGEST``, and sums of
    distances stop at the greatest long. NULL ids are never first centroids while others are left; repeated rows count each.
    """
    vectors = stored(whole_vectors(vectors, size, scale, id_col, vector_col), "vectors")
    centroids = first_centroids(vectors, clusters, seed).reshape(-1, size)
    if not len(centroids):
        return vectors.selectExpr("id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    state = assign(vectors, centroids)
    for _ in range(rounds):
        moved, radius = next_centroids(state, centroids)
        state, centroids = assign(state, moved, nearing(centroids, moved, radius)), moved
    inertia = {r["cluster"]: int(r["inertia"]) for r in state.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    most = (1 << 63) - 1
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(k, min(n, most), min(sum(inertia.values()), most), digests[k]) for k, n in inertia.items()]
    summary = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("id", "cluster", "distance").join(F.broadcast(summary), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
