"""Connected components of an edge list, as iterated DataFrame joins.

Every round rewires the edges towards the least vertex of each neighbourhood,
alternating two steps:

* large star: every neighbour greater than a vertex is linked to the least
  vertex of that neighbourhood;
* small star: a vertex and its smaller neighbours are linked to the least of
  them.

Both keep connectivity, and the depth of the remaining trees shrinks
geometrically, so a long chain of vertices in any order needs a number of
rounds that grows with the logarithm of its length. The loop ends when a round
changes no edge; there is no bound on the number of rounds. Each round's edges
are checkpointed, and only their count and a digest reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import checkpoint_dir


def _to_least(edges: DataFrame) -> DataFrame:
    """Link the ``other`` end of every edge to the least ``other`` of its ``vertex``."""
    least = edges.groupBy("vertex").agg(F.min("other").alias("least"))
    moved = edges.join(least.withColumnRenamed("vertex", "of"), F.col("vertex") == F.col("of"))
    return moved.select(F.col("other").alias("src"), F.col("least").alias("dst"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("vertex"), F.col("dst").alias("other")).unionByName(
        edges.select(F.col("dst").alias("vertex"), F.col("src").alias("other"))
    )
    least = both.groupBy("vertex").agg(F.min("other").alias("least"))
    greater = both.where(F.col("other") > F.col("vertex"))
    moved = greater.join(least.withColumnRenamed("vertex", "of"), F.col("vertex") == F.col("of"))
    return moved.select(F.col("other").alias("src"), F.least("least", "vertex").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("src").alias("vertex"), F.col("dst").alias("other"))
    roots = down.groupBy("vertex").agg(F.min("other").alias("dst")).select(F.col("vertex").alias("src"), "dst")
    return _to_least(down).unionByName(roots).where(F.col("src") != F.col("dst")).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` linking every vertex that has edges to the least id of its component.

    ``edges`` has comparable columns ``src`` and ``dst``, read as undirected;
    self-links and edges with a NULL end are left out. The least vertex of a
    component has no row of its own.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.where(F.col("src") != F.col("dst"))
    current = current.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    digest = F.expr("bit_xor(xxhash64(src, dst))")
    before = current.agg(F.count(F.lit(1)), digest).first()
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = current.agg(F.count(F.lit(1)), digest).first()
        if after == before:
            break
        before = after
    return current


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex; ``component`` is the least id of its component.

    ``vertices`` has column ``id`` (unique, non-NULL); ``edges`` has ``src``
    and ``dst``, read as undirected.
    """
    stars = component_stars(edges)
    linked = vertices.select("id").join(stars, F.col("id") == F.col("src"), "left")
    return linked.select("id", F.coalesce("dst", "id").alias("component"))
