"""The table store: named collections that each run replaces.

A :class:`Store` is a folder of tables in one format (Parquet by default) or
an external connector such as MongoDB, chosen by configuration. Writes use
``mode("overwrite")``, so a rerun replaces each collection as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from aerolake.session import scratch_path, table_exists

#: Collections served to readers (RAW tables are not served).
SERVED = (
    "airports_processed",
    "airspaces_processed",
    "obstacles_processed",
    "airport_airspaces",
    "airport_obstacles",
)


@dataclass(frozen=True)
class Store:
    """Named tables under ``root`` in ``format``; ``options`` go to every read and write.

    For a connector that addresses tables by option rather than path (such as
    ``mongodb``), ``name_option`` names the option that carries the table name.
    """

    root: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    name_option: str | None = None

    @staticmethod
    def from_conf(spark: SparkSession) -> "Store":
        """Build from ``aerolake.store.*`` settings.

        Without ``aerolake.store.path`` the tables go to a new folder under the
        checkpoint folder, so separate runs never share tables.
        """
        fmt = spark.conf.get("aerolake.store.format", "parquet")
        root = spark.conf.get("aerolake.store.path", None) or scratch_path(spark, "store")
        name_option = "collection" if fmt in ("mongodb", "mongo") else None
        opts = {}
        uri = spark.conf.get("aerolake.store.uri", None)
        if uri:
            opts["connection.uri"] = uri
        database = spark.conf.get("aerolake.store.database", None)
        if database:
            opts["database"] = database
        return Store(root.rstrip("/"), fmt, opts, name_option)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str) -> None:
        """Replace collection ``name`` with the rows of ``df``."""
        writer = df.write.format(self.format).mode("overwrite").options(**self.options)
        if self.name_option:
            writer.option(self.name_option, name).save()
        else:
            writer.save(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Every row of collection ``name`` as stored."""
        spark = SparkSession.active()
        reader = spark.read.format(self.format).options(**self.options)
        if self.name_option:
            return reader.option(self.name_option, name).load()
        return reader.load(self.path(name))

    def has(self, name: str) -> bool:
        """Whether collection ``name`` is stored. Connectors that create collections on demand always have it."""
        return bool(self.name_option) or table_exists(SparkSession.active(), self.path(name))

    def write_and_read(self, df: DataFrame, name: str) -> DataFrame:
        """Write a collection and return it read back, cutting the lineage."""
        self.write(df, name)
        return self.read(name)


def read_collection(store: Store, name: str) -> DataFrame:
    """Serve one published collection: every row, no filter, order or paging."""
    if name not in SERVED:
        raise ValueError(f"unknown collection {name!r}; served: {', '.join(SERVED)}")
    return store.read(name)
