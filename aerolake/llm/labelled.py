"""Joins of documents with lists of ids, and a bounded sample of labelled texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.memory import release_memory
from aerolake.session import stored

#: Lists of up to so many ids are sent to every task; longer ones are joined by a shuffle.
SMALL_IDS = 1_000_000


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number ``row``, the same each time it is read, as ids may be NULL or repeated.

    Rows of files are numbered by file and place, so texts are not copied. Other tables are stored
    first. Each row of ``docs`` must be one row of a file, not one of several made from it.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "rows")
    placed = docs.select("*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_index"))
    names = sorted(r["row_file"] for r in placed.select("row_file").distinct().collect())
    # An Arrow table, as lists of rows would start further Python workers on the executors.
    listed = pa.table({"file_number": pa.array(range(len(names)), pa.int64()), "file_name": pa.array(names, pa.string())})
    files = docs.sparkSession.createDataFrame(listed)
    placed = placed.join(F.broadcast(files), F.col("row_file") == F.col("file_name"))
    return placed.select(*[F.col(f"`{c}`") for c in docs.columns], (F.col("file_number") * F.lit(1 << 40) + F.col("row_index")).alias("row"))


def select_ids(docs: DataFrame, ids: DataFrame, id_col: str, keep: bool = True) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids`` (one column), or with ``keep=False`` those whose id is not.

    Texts are not shuffled unless the list has over ``SMALL_IDS`` ids. Rows with a NULL id are in no list.
    """
    listed = ids.toDF("listed_id")
    if ids.count() <= SMALL_IDS:
        listed = F.broadcast(listed)
    return docs.join(listed, docs[f"`{id_col}`"] == F.col("listed_id"), "left_semi" if keep else "left_anti")


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> list[tuple[str, int]]:
    """``(text, label)`` of at most ``most`` labelled documents, an equal number per label as far as there are any.

    ``labels`` has ``id_col`` and ``label_col``. Which documents are taken depends on a
    hash of their ids alone, so reruns agree. Equal texts count once per label; NULL texts and labels are left out.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("of"), F.col(f"`{label_col}`").cast("int").alias("label")).dropna()
    chosen = None
    found = [r["label"] for r in known.select("label").distinct().orderBy("label").collect()]
    for label in found:
        mine = known.where(F.col("label") == label).orderBy(F.xxhash64("of"), "of").limit(max(1, most // len(found)))
        chosen = mine if chosen is None else chosen.unionByName(mine)
    if chosen is None:
        return []
    slim = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where(F.col("text").isNotNull())
    rows = slim.join(F.broadcast(chosen), F.col("id") == F.col("of")).select("text", "label").collect()
    sample = sorted({(r["text"], r["label"]) for r in rows})
    del rows
    release_memory()
    return sample
