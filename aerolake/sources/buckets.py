"""Tables in buckets that a merge rewrites one by one, without a moment at which rows are missing.

Every bucket has two folders, of which readers use one. A write fills the other and then adds one small file that says
which folder of each bucket is current. A write that stops earlier has changed nothing that is read, and
the next write of the bucket fills the same folder again.

A table has one writer at a time. Of the files under ``current``, only the last one written is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import table_exists


def _current(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The number of the last write, and the folder that each bucket has since then."""
    if not table_exists(spark, f"{path}/current"):
        return 0, {}
    files = spark.read.schema("write long, folders map<int,int>").parquet(f"{path}/current")
    last = files.orderBy(F.desc("write")).first()
    return (last["write"], last["folders"]) if last else (0, {})


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` with its ``_bucket`` column; None where nothing was written yet."""
    folders = _current(spark, path)[1]
    if not folders:
        return None
    current = F.array(*[F.lit(folders.get(b, -1)) for b in range(max(folders) + 1)])
    return spark.read.parquet(f"{path}/rows").where(F.get(current, F.col("_bucket")) == F.col("_folder")).drop("_folder")


def replace_buckets(rows: DataFrame, path: str) -> None:
    """Replace the buckets that occur in ``rows`` (column ``_bucket``, from 0 up) and keep all others.

    ``rows`` is evaluated twice, so it should be checkpointed or stored.
    """
    spark = rows.sparkSession
    write, folders = _current(spark, path)
    changed = {r["_bucket"]: 1 - folders.get(r["_bucket"], 1) for r in rows.select("_bucket").distinct().collect()}
    if not changed:
        return
    target = F.array(*[F.lit(changed.get(b, -1)) for b in range(max(changed) + 1)])
    placed = rows.withColumn("_folder", F.get(target, F.col("_bucket")))
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket", "_folder").parquet(f"{path}/rows")
    _switch(spark, path, write + 1, folders | changed)


def _switch(spark: SparkSession, path: str, write: int, folders: dict[int, int]) -> None:
    """Make ``folders`` current, by one file that appears whole or not at all."""
    spark.createDataFrame([(write, folders)], "write long, folders map<int,int>").coalesce(1).write.mode("append").parquet(f"{path}/current")
