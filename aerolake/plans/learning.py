"""Obstacle groupings and a type model, built with Spark's own ML and joins.

* :func:`obstacle_clusters`: connected components of obstacles under 500 m
  apart (wind farms and the like);
* :func:`obstacle_hubs`: spherical k-means over obstacle positions;
* :func:`obstacle_type_check`: a type classifier from name words, height and
  lighting, flagging records whose stated type disagrees with it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import haversine_km, is_usable, unit_vector
from aerolake.operators.components import connected_components
from aerolake.operators.radius_join import radius_join
from aerolake.session import checkpoint_dir


def obstacle_clusters(obstacles: DataFrame, link_km: float = 0.5, min_size: int = 3) -> DataFrame:
    """Members of clusters of ``min_size`` or more obstacles linked under ``link_km``.

    ``cluster_id`` is the least member name (names are unique in PROCESSED).
    """
    checkpoint_dir(obstacles.sparkSession)
    pts = obstacles.where(F.col("name").isNotNull() & is_usable("latitude", "longitude")).select("name", "latitude", "longitude")
    edges = radius_join(
        pts, pts, ("latitude", "longitude"), ("latitude", "longitude"), link_km,
        [F.col("name").alias("src")], [F.col("name").alias("dst")],
    ).where(F.col("src") < F.col("dst")).checkpoint()
    # An obstacle without links is a component of one, never reported, so
    # only linked obstacles take part in the label rounds.
    linked = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    comp = connected_components(linked, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").where(F.col("cluster_size") >= min_size).select(
        F.col("id").alias("obstacle_name"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def obstacle_hubs(obstacles: DataFrame, k: int = 16, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Assign each obstacle with a usable point to one of ``k`` spatial hubs.

    k-means runs on unit vectors with cosine distance (spherical k-means), so
    each obstacle's hub is the one whose centre is nearest along the great
    circle; hub centres are projected back to latitude and longitude. Columns:
    ``obstacle_name, hub, hub_lat, hub_lon, distance_km`` (to the hub centre).
    """
    pts = obstacles.where(is_usable("latitude", "longitude")).select(
        F.col("name").alias("obstacle_name"), "latitude", "longitude"
    )
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features")
    data = vec.transform(pts.withColumn("x", x).withColumn("y", y).withColumn("z", z))
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, distanceMeasure="cosine", featuresCol="features", predictionCol="hub"
    ).fit(data)
    centres = [(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())]
    cdf = obstacles.sparkSession.createDataFrame(centres, "hub int, cx double, cy double, cz double")
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    cdf = cdf.select(
        "hub",
        F.degrees(F.asin(F.col("cz") / norm)).alias("hub_lat"),
        F.degrees(F.atan2(F.col("cy"), F.col("cx"))).alias("hub_lon"),
    )
    # k centre rows: a fixed, tiny table.
    out = model.transform(data).join(F.broadcast(cdf), "hub")
    return out.select(
        "obstacle_name", "hub", "hub_lat", "hub_lon",
        haversine_km("latitude", "longitude", "hub_lat", "hub_lon").alias("distance_km"),
    )


def obstacle_type_check(obstacles: DataFrame, holdout_pct: int = 20, seed: int = 11) -> DataFrame:
    """Predict obstacle type from name words, height and lighting; flag disagreements.

    Records with a known type are split by a hash of the name: ``holdout_pct``
    percent are held out of training. Columns: ``name, type, predicted_type,
    confidence, held_out, disagrees``.
    """
    h = F.col("height_parsed.value")
    data = obstacles.where(F.col("type").isNotNull()).select(
        "name",
        "type",
        F.coalesce(F.col("name"), F.lit("")).alias("_text"),
        F.when(is_usable(h), h).otherwise(0.0).alias("_height"),
        F.when(is_usable(h), 1.0).otherwise(0.0).alias("_has_height"),
        F.when(F.col("lighted") == F.lit(True), 1.0).otherwise(0.0).alias("_lit"),
        F.col("type").cast("double").alias("label"),
        ((F.abs(F.xxhash64(F.lit(seed), F.coalesce("name", F.lit("")))) % 100) < holdout_pct).alias("held_out"),
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 12),
            VectorAssembler(inputCols=["_tf", "_height", "_has_height", "_lit"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select(
        "name",
        "type",
        F.col("prediction").cast("bigint").alias("predicted_type"),
        confidence.alias("confidence"),
        "held_out",
        (F.col("prediction").cast("bigint") != F.col("type")).alias("disagrees"),
    )
