"""Polling the upstream and comparing it with the topics, against plain Python over the same tables."""

import json
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from aerolake import jobs
from aerolake.plans import reconcile
from aerolake.plans import refresh as rf
from aerolake.sources import api
from aerolake.sources.store import Store
from aerolake.sources.topics import ENTITIES, TopicSource, read_topic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def whole_page(reply):
    try:
        page = json.loads(reply["body"] or "", parse_float=Decimal) if reply["status"] == 200 else None
    except ValueError:
        return None
    return page if isinstance(page, dict) and isinstance(page.get("items"), list) else None


def plain_poll(source_dir):
    """The requests a poll makes, and the whole pages it gets, by ``(entity, listing, page)``."""
    replies = {(r["url"], r["attempt"]): r for r in pq.read_table(f"{source_dir}/upstream_replies.parquet").to_pylist()}
    made, pages = set(), {}
    for entity, listing in {(e["entity"], e["url"]) for e in pq.read_table(f"{source_dir}/feed_endpoints.parquet").to_pylist()}:
        number, last = 1, 1
        while number <= last:
            for attempt in range(1, api.ATTEMPTS + 1):
                url = f"{listing}&page={number}"
                if (url, attempt) not in replies:
                    break
                made.add((entity, url, attempt))
                page = whole_page(replies[url, attempt])
                if page is not None:
                    pages[entity, listing, number] = page["items"]
                    last = max(last, page["totalPages"] or 0, page["nextPage"] or 0)
                    break
            number += 1
    return made, pages


@pytest.fixture(scope="module")
def replies(spark, source_dir):
    return jobs.feed_fetch(spark, source_dir)


def test_poll_makes_only_the_requests_it_needs(source_dir, replies):
    made, pages = plain_poll(source_dir)
    got = [(r["entity"], r["url"], r["attempt"]) for r in replies.collect() if r["status"] is not None or (r["entity"], r["url"], r["attempt"]) in made]
    assert len(got) == len(set(got)) and set(got) == made
    found = api.listed_records(replies).select("entity", "listing", "page", "position").collect()
    assert {tuple(r) for r in found} == {(*key, k) for key, items in pages.items() for k, item in enumerate(items) if isinstance(item, dict)}


def test_listing_that_grows_is_read_to_its_end(spark):
    """Made-up replies: page 1 comes late and knows of two pages, page 2 of three."""
    page = lambda number, total, *items: json.dumps({"page": number, "totalPages": total, "nextPage": None, "items": items})
    rows = [("u&page=1", 1, None, None), ("u&page=1", 2, 200, '{"items":[{'), ("u&page=1", 3, 200, page(1, 2, {"_id": "a"}, 5)), ("u&page=1", 4, 200, page(1, 9)),
            ("u&page=2", 1, 200, page(2, 3, {"_id": "b"})), ("u&page=3", 1, 404, "gone"), ("u&page=3", 2, 200, page(3, 3)), ("u&page=4", 1, 200, page(4, 3))]
    recorded = spark.createDataFrame([(u, a, s, "", b) for u, a, s, b in rows], "url string, attempt int, status int, content_type string, body string")
    endpoints = spark.createDataFrame([("airports", "u"), ("airports", "u"), ("obstacles", "silent")], "entity string, url string")
    replies = api.poll_listings(endpoints, api.recorded_upstream(recorded))
    assert sorted((r["url"], r["attempt"]) for r in replies.collect()) == [("silent&page=1", 1), ("u&page=1", 1), ("u&page=1", 2), ("u&page=1", 3), ("u&page=2", 1), ("u&page=3", 1)]
    assert [r["page"] for r in api.listed_records(replies).orderBy("page").collect()] == [1, 2]


def canonical(value):
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [canonical(v) for v in value]
    if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
        return ("number", str(Decimal(value).normalize() + 0))
    return value


def text_of(value):
    return json.dumps(canonical(value), sort_keys=True)


def test_poll_refresh_rebuilds_the_tables_and_repeats_itself(spark, source_dir, replies, tmp_path):
    store, topics = Store(str(tmp_path / "store")), TopicSource("parquet", str(tmp_path / "topics"))
    counts = {r["collection"]: r["n_rows"] for r in rf.poll_refresh(spark, replies, topics, store).collect()}
    assert list(counts) == list(rf.FULL_REFRESH_TABLES)
    _, pages = plain_poll(source_dir)
    for entity in ENTITIES:
        items = [item for (of, _, _), found in sorted(pages.items()) if of == entity for item in found if isinstance(item, dict)]
        assert counts[f"{entity}_raw"] == len({text_of(i) for i in items})
        assert counts[f"{entity}_processed"] == len({i.get("name") for i in items})
        published = read_topic(spark, topics, entity).orderBy("offset").collect()
        assert [r["offset"] for r in published] == list(range(len(items)))
        assert [text_of(json.loads(r["value"], parse_float=Decimal)) for r in published] == [text_of(i) for i in items]
    before = {name: sorted(map(str, store.read(name).collect())) for name in counts}
    again = {r["collection"]: r["n_rows"] for r in rf.poll_refresh(spark, replies, topics, store).collect()}
    assert again == counts
    assert {name: sorted(map(str, store.read(name).collect())) for name in counts} == before


def test_entity_without_replies_gives_empty_tables(spark, replies, tmp_path):
    some = replies.where("entity = 'obstacles'")
    counts = {r["collection"]: r["n_rows"] for r in rf.poll_refresh(spark, some, TopicSource("parquet", str(tmp_path / "t")), Store(str(tmp_path / "s"))).collect()}
    assert counts["obstacles_raw"] > 0 and counts["airports_processed"] == counts["airport_obstacles"] == 0


def plain_fields(record):
    out = {}
    for name, value in record.items():
        if name in ("elevation", "height", "geometry") and isinstance(value, str):
            try:
                value = json.loads(value, parse_float=Decimal)
            except ValueError:
                pass
        if value is not None:
            out[name] = text_of(value)
    return out


def test_reconciliation_equals_plain_python(spark, source_dir, replies):
    _, pages = plain_poll(source_dir)
    listed, held, order = {}, {}, {}
    for (entity, listing, number), items in sorted(pages.items()):
        listed |= {(entity, i["_id"]): plain_fields(i) for i in items if isinstance(i, dict) and isinstance(i.get("_id"), str)}
    for entity, (_, table) in ENTITIES.items():
        for m in pq.read_table(f"{source_dir}/{table}.parquet").to_pylist():
            try:
                body = json.loads((m["value"] or b"").decode("utf-8"), parse_float=Decimal)
            except ValueError:
                continue
            for k, record in enumerate(body if isinstance(body, list) else [body]):
                if isinstance(record, dict) and isinstance(record.get("_id"), str):
                    key, at = (entity, record["_id"]), (m["timestamp"], m["partition"], m["offset"], k)
                    if key not in order or at > order[key]:
                        order[key], held[key] = at, plain_fields(record)
    expected = {}
    for key in listed.keys() | held.keys():
        now, then = listed.get(key), held.get(key)
        if now is None or then is None:
            expected[key] = ("not_listed" if now is None else "not_stored", [])
        elif now != then:
            expected[key] = ("changed", sorted(n for n in now.keys() | then.keys() if now.get(n) != then.get(n)))
    topics = {e: read_topic(spark, TopicSource("parquet", source_dir), e) for e in ENTITIES}
    messages = topics["airports"].unionByName(topics["airspaces"]).unionByName(topics["obstacles"])
    got = reconcile.upstream_reconciliation(api.listed_records(replies), messages).collect()
    assert {(r["entity"], r["_id"]): (r["state"], r["fields"]) for r in got} == expected and len(got) == len(expected)
    states = defaultdict(int)
    for state, _ in expected.values():
        states[state] += 1
    assert len(states) == 3


def test_embedded_json_and_nulls_compare_by_value(spark):
    item = '{"_id":"x","a":null,"n":1e1,"elevation":{"value":2.50,"unit":0},"height":"{oops","geometry":"null","note":"{}"}'
    held = '{"note":{},"height":"{oops","elevation":"{\\\\"unit\\\\":0,\\\\"value\\\\":25E-1}","n":10,"b":null,"_id":"x"}'.replace("\\\\", "\\")
    df = spark.createDataFrame([("airports", "u", 1, 0, item)], "entity string, listing string, page int, position int, text string")
    from pyspark.sql import functions as F

    from aerolake.functions.records import record_variants

    listed = df.withColumn("item", F.get(record_variants("text"), 0)).drop("text")
    message = [("feed.airports", 0, 0, bytearray(held.encode()))]
    messages = spark.createDataFrame(message, "topic string, partition int, offset long, value binary").withColumn("timestamp", F.current_timestamp())
    assert [tuple(r) for r in reconcile.upstream_reconciliation(listed, messages).collect()] == [("airports", "x", "changed", ["note"])]
