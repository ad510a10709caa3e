"""A training corpus from raw documents, in five stages.

Toxic documents go, then junk; one document of each group of near copies stays; sources are
mixed to target weights; and what is left is packed into sequences of tokens. Each stage
takes all that its predecessor kept, as a stored table. ``run`` applies them to
``documents.parquet`` in a folder that also holds ``labels.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import jaccard_join, jobs, mixing, packing, quality_model, toxicity
from aerolake.llm.labelled import numbered, select_ids
from aerolake.session import apply_recommended_conf, stored

#: Words in a block of the mix: most documents are shorter and stay whole.
MIX_BLOCK = 1024


def _without(docs: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    return select_ids(docs, stored(rows.select("id"), label), "row", keep=False).drop("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    apply_recommended_conf(spark)
    docs = numbered(docs)
    scores = toxicity.score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), row_col="row")
    return _without(docs, scores.where(F.col("score") >= 0.5), "toxic")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier readable than junk."""
    apply_recommended_conf(spark)
    docs = numbered(docs)
    ratings = spark.read.parquet(f"{sf_dir}/labels.parquet").withColumn("grade", jobs.grade())
    scores = quality_model.score_grades(docs, quality_model.train_grades(docs, ratings), id_col="row")
    return _without(docs, scores.where(F.get("tails", F.lit(0)) < 0.5), "junk")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group linked by a similarity of 0.8 over five-word shingles."""
    apply_recommended_conf(spark)
    docs = numbered(docs)
    found = jaccard_join.jaccard_components(docs, id_col="row", width=5, percent=80)
    return _without(docs, found.where(F.col("id") != F.col("component")), "copies")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents, or parts of long ones, as often as the mix of sources takes them."""
    apply_recommended_conf(spark)
    return mixing.mixed_documents(docs, MIX_BLOCK).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces, their token ids and their places in sequences of 1024 tokens."""
    apply_recommended_conf(spark)
    return packing.pack_documents(docs, jobs.tokenizer_json(), 1024).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_junk),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
