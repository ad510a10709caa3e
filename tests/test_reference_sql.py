"""Reports against their reference SQL run by DuckDB over the same Parquet tables."""

import math

import duckdb
import pytest

from aerolake.plans import feeds
from aerolake.plans.reference_sql import NAMES, reference_sql
from aerolake.sources import api
from aerolake.sources.topics import ENTITIES, TopicSource, read_topic


def _duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in [t for _, t in ENTITIES.values()] + ["api_pages"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf}/{table}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_equals_reference_sql(spark, data_dir, name, folder):
    from aerolake.session import apply_recommended_conf

    apply_recommended_conf(spark)
    import os

    sf = f"{data_dir}/{folder}"
    if not os.path.isdir(sf):
        pytest.skip(f"{folder} tables not present")
    if name == "poll_window_counts":
        import tempfile

        from aerolake.sources.store import Store
        from aerolake.streaming import jobs as streams

        store = Store(tempfile.mkdtemp(prefix="aerolake-windows-"))
        streams.stream_window_counts(spark, TopicSource("parquet", sf), store)
        df = streams.window_counts(spark, store)
    elif name in ("infer_feed_schema", "unknown_fields_report"):
        import tempfile

        from pyspark.sql import functions as F

        from aerolake.plans.refresh import write_raw
        from aerolake.sources.store import Store

        store = Store(tempfile.mkdtemp(prefix="aerolake-raw-"))
        source = TopicSource("parquet", sf)
        raw = feeds.union_topics(
            {e: write_raw(spark, source, store, e).withColumn("topic", F.lit(t)) for e, (t, _) in ENTITIES.items()}
        )
        if name == "infer_feed_schema":
            df = feeds.infer_feed_schema(raw)
        else:
            df = feeds.unknown_fields_report(raw, {t: e for e, (t, _) in ENTITIES.items()})
    elif name in ("fetch_completeness", "publish_responses"):
        pages = spark.read.parquet(f"{sf}/api_pages.parquet")
        df = api.fetch_completeness(pages) if name == "fetch_completeness" else api.responses_to_publish(pages).drop("order")
    else:
        source = TopicSource("parquet", sf)
        entities = ("obstacles",) if name == "approx_heavy_names" else tuple(ENTITIES)
        msgs = feeds.union_topics({e: read_topic(spark, source, e) for e in entities})
        df = getattr(feeds, name)(msgs)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    rel = _duck(sf).sql(reference_sql(name))
    exp = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=repr)
    assert len(got) > 0 and got == exp
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)
