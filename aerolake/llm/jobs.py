"""Jobs over the document and embedding tables, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import cost_packing, drift_clusters, jaccard_join, mixing, packing, quality_model, source_divergence, toxicity, vector_links
from aerolake.session import apply_recommended_conf, stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    apply_recommended_conf(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_json(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def grade() -> Column:
    """A rating from the quality and toxicity labels: 0 for junk, 1 for readable but toxic text, 2 for clean text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every document, the chance of each grade or a better one, and whether it is selected:
    when it is likelier than not to be better than junk."""
    docs = _table(spark, source_dir, "documents")
    model = quality_model.train_grades(docs, _table(spark, source_dir, "labels").withColumn("grade", grade()))
    scores = quality_model.score_grades(docs, model)
    readable = F.coalesce(F.get("tails", F.lit(0)), F.lit(1.0))
    return scores.select(F.col("id").alias("doc_id"), "expected_grade", readable.alias("p_readable"), F.coalesce(F.get("tails", F.lit(1)), F.lit(1.0)).alias("p_clean"), (readable >= 0.5).alias("selected"))


def held_out() -> Column:
    """A fifth of all documents, whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document from labels outside the held-out fifth, with the nearest example as evidence."""
    labels = _table(spark, source_dir, "labels").where(~held_out())
    scores = toxicity.score_toxicity(_table(spark, source_dir, "documents"), labels).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest_text", "cosine")


def embedding_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among embeddings of the same label, at a cosine of 0.98; the least id of a component is kept."""
    links = vector_links.linked_vectors(_table(spark, source_dir, "embeddings"), 0.98)
    return links.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places of all documents in sequences of 1024 tokens, with a checksum of each piece's token ids."""
    pieces = packing.token_pieces(_table(spark, source_dir, "documents"), tokenizer_json(), 1024)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack_pieces(pieces, 1024).withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1, 5, ... takes."""
    return mixing.mixture(_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def shingle_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 over four-word shingles."""
    found = jaccard_join.jaccard_components(_table(spark, source_dir, "documents"), width=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divergence of every source from the others of its language, and the 200 terms that set it apart most."""
    return source_divergence.source_divergence(_table(spark, source_dir, "documents"))


def balanced_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places of all documents in sequences of 2048 tokens of about equal cost, with a checksum of each piece's ids."""
    packed = cost_packing.pack_by_cost(_table(spark, source_dir, "documents"), tokenizer_json("word_bpe_49k.json"))
    return packed.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings in 40 clusters after five rounds, with each cluster's inertia and a digest of its centroid."""
    return drift_clusters.drift_clusters(_table(spark, source_dir, "embeddings")).withColumnRenamed("id", "vec_id")
