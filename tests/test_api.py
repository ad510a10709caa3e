"""The paged API jobs against a plain-Python reading of the page log."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolake.sources import api


@pytest.fixture(scope="module")
def pages_path(data_dir):
    return f"{data_dir}/sf0.01/api_pages.parquet"


def _good(row):
    if row["status"] != 200 or row["body"] is None:
        return None
    try:
        body = json.loads(row["body"])
    except Exception:
        return None
    if isinstance(body, dict) and isinstance(body.get("items"), list):
        return body["items"]
    return None


def _first_good(rows):
    first = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["page_id"])):
        items = _good(r)
        if items is not None and (r["entity"], r["page"]) not in first:
            first[(r["entity"], r["page"])] = items
    return first


def test_flatten_pages(spark, pages_path):
    rows = pq.read_table(pages_path).to_pylist()
    exp = set()
    for (entity, page), items in _first_good(rows).items():
        for i, it in enumerate(items):
            if isinstance(it, dict):
                name = it.get("name")
                exp.add((entity, page, i, it.get("_id"), name if name is None or isinstance(name, str) else json.dumps(name)))
    got = api.flatten_pages(spark.read.parquet(pages_path)).collect()
    assert {(r["entity"], r["page"], r["position"], r["_id"], r["name"]) for r in got} == exp
    for r in got[:50]:
        assert isinstance(json.loads(r["record"]), dict)


def test_fetch_completeness(spark, pages_path):
    rows = pq.read_table(pages_path).to_pylist()
    first = _first_good(rows)
    got = {r["entity"]: r.asDict() for r in api.fetch_completeness(spark.read.parquet(pages_path)).collect()}
    for entity in {r["entity"] for r in rows}:
        mine = [r for r in rows if r["entity"] == entity]
        pages = {r["page"] for r in mine}
        good = {p for (e, p) in first if e == entity}
        assert got[entity] == {
            "entity": entity,
            "n_requests": len(mine),
            "n_pages": len(pages),
            "n_good": len(good),
            "n_failed": len(pages - good),
            "n_items": sum(len(first[(entity, p)]) for p in good),
            "n_retries": sum(1 for r in mine if r["attempt"] > 1),
        }


def test_responses_to_publish(spark, pages_path):
    rows = pq.read_table(pages_path).to_pylist()
    exp = {r["page_id"]: ("feed." + r["entity"], r["body"].encode("utf-8")) for r in rows if r["status"] is not None and 200 <= r["status"] <= 299 and r["body"] is not None}
    got = {r["page_id"]: (r["topic"], bytes(r["value"])) for r in api.responses_to_publish(spark.read.parquet(pages_path)).collect()}
    assert got == exp


def test_fetch_pages_retries_with_injected_fetcher(spark):
    calls = {"https://x.test/a?page=1": [(503, "text/plain", "busy"), (200, "application/json", '{"items":[]}')], "https://x.test/a?page=2": [(None, None, None)] * 3}

    def fetcher(url, headers):
        # Made-up responses standing in for the remote API.
        answers = calls[url]
        key = (url, headers.get("x-key"))
        fetcher.seen[key] = fetcher.seen.get(key, -1) + 1
        return answers[min(fetcher.seen[key], len(answers) - 1)]

    fetcher.seen = {}
    reqs = spark.createDataFrame([("airports", "https://x.test/a?page=1", 1), ("airports", "https://x.test/a?page=2", 2)], "entity string, url string, page int")
    got = sorted((r["page"], r["attempt"], r["status"]) for r in api.fetch_pages(reqs.coalesce(1), {"x-key": "k"}, fetcher).collect())
    assert got == [(1, 1, 503), (1, 2, 200), (2, 1, None), (2, 2, None), (2, 3, None)]


def test_publish_appends_in_fetch_order(spark, pages_path, tmp_path):
    from aerolake.sources.topics import TopicSource, append_messages, read_topic

    log = TopicSource("parquet", str(tmp_path))
    msgs = api.responses_to_publish(spark.read.parquet(pages_path)).where(F.col("topic") == "feed.obstacles")
    append_messages(msgs, log, "obstacles")
    append_messages(msgs, log, "obstacles")
    stored = read_topic(spark, log, "obstacles").orderBy("offset").collect()
    ordered = [r["value"] for r in msgs.orderBy("order").collect()]
    assert [bytes(r["value"]) for r in stored] == [bytes(v) for v in ordered] * 2
    assert len({r["offset"] for r in stored}) == len(stored)
