"""The paged HTTP API of the feed service: fetching, flattening and publishing pages.

A listing is read in rounds. The first asks for page 1 of every listing, and the replies tell which
pages to ask for next, until no reply mentions a page that is still unread: listings can grow while
they are read.

Fetching runs on executors with ``mapInPandas`` so pages are requested in
parallel; the HTTP client is a small per-request helper and can be replaced
(for instance in tests) by passing ``fetcher``. Since a task retry repeats
its requests, the fetched responses should be written once before use.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.records import canonical_variant, parse_json, plain_numbers
from aerolake.session import stored

#: Columns of one fetched page, as in the page log.
RESPONSE_SCHEMA = (
    "entity string, url string, page int, attempt int, fetched_at timestamp, "
    "status int, content_type string, body string"
)

#: Seconds allowed to open a connection.
CONNECT_TIMEOUT_S = 30.0

#: How often a poll requests a page before it gives it up.
ATTEMPTS = 8


def http_get(url: str, headers: dict, timeout: float = CONNECT_TIMEOUT_S) -> tuple[int | None, str | None, str | None]:
    """GET one URL: (status, content type, body), or NULLs when no response came."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.headers.get("Content-Type"), resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get("Content-Type") if err.headers else None, err.read().decode("utf-8", "replace")
    except Exception:
        return None, None, None


def _settled(status: int | None, body: str | None) -> bool:
    """Whether another attempt is pointless: the reply is a whole page, or an error of the request itself."""
    if status != 200:
        return status is not None and 400 <= status < 500 and status != 429
    try:
        page = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(page, dict) and isinstance(page.get("items"), list)


def fetch_pages(requests: DataFrame, headers: dict | None = None, fetcher: Callable | None = None, attempts: int = 3) -> DataFrame:
    """Fetch every ``entity, url, page`` request on the executors.

    A request is retried up to ``attempts`` times while it times out, the
    server answers 429 or 5xx, or the reply is no whole page; every attempt is kept, as in the page log.
    ``headers`` carries the API key, which comes from configuration.
    """
    # Ship this module's helpers by value so executors need not have the
    # package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    get = fetcher or http_get
    hdrs = dict(headers or {})

    def run(batches):
        for pdf in batches:
            rows = []
            for entity, url, page in zip(pdf["entity"], pdf["url"], pdf["page"]):
                for attempt in range(1, attempts + 1):
                    status, ctype, body = get(url, hdrs)
                    rows.append((entity, url, int(page), attempt, datetime.now(timezone.utc), status, ctype, body))
                    if _settled(status, body):
                        break
            yield pd.DataFrame(rows, columns=["entity", "url", "page", "attempt", "fetched_at", "status", "content_type", "body"])

    # Dealt out on purpose: requests are few and small, but each one waits for a reply.
    spark = requests.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = requests.select("entity", "url", F.col("page").cast("int")).repartition(tasks, "url", "page")
    return dealt.mapInPandas(run, RESPONSE_SCHEMA)


def page_items(body="body") -> Column:
    """The ``items`` of a page as variants with exact numbers; NULL for anything but a whole page."""
    return F.try_variant_get(parse_json(plain_numbers(body)), "$.items", "array<variant>")


def recorded_upstream(replies: DataFrame, attempts: int = ATTEMPTS) -> Callable[[DataFrame], DataFrame]:
    """Fetches from recorded ``url, attempt, status, content_type, body`` replies, as :func:`fetch_pages` does from a server.

    An address without a recorded reply times out once.
    """

    def fetch(requests: DataFrame) -> DataFrame:
        found = requests.join(replies.select("url", "attempt", "status", "content_type", "body").where(F.col("attempt") <= attempts), "url", "left")
        whole = (F.col("status") == 200) & page_items().isNotNull()
        refused = F.col("status").between(400, 499) & (F.col("status") != 429)
        last = F.min(F.when(whole | refused, F.col("attempt"))).over(Window.partitionBy("entity", "url"))
        made = found.withColumn("last", last).where(F.col("last").isNull() | F.col("attempt").isNull() | (F.col("attempt") <= F.col("last")))
        attempt = F.coalesce("attempt", F.lit(1)).alias("attempt")
        return made.select("entity", "url", F.col("page").cast("int"), attempt, F.current_timestamp().alias("fetched_at"), "status", "content_type", "body")

    return fetch


def poll_listings(endpoints: DataFrame, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every reply to the requests that read all pages of the ``entity, url`` listings, with its ``listing``.

    A listing whose first page never comes is left after that page; a missing page in between costs only
    itself. Each round's replies are stored once, so no request is repeated by a later step.
    """
    requests = endpoints.select("entity", F.col("url").alias("listing"), F.lit(1).alias("page")).distinct()
    replies = None
    while replies is None or not requests.isEmpty():
        address = F.concat("listing", F.lit("&page="), F.col("page").cast("string"))
        fetched = fetch(requests.select("entity", address.alias("url"), "page"))
        listing = F.regexp_replace("url", r"&page=\d+$", "")
        fetched = stored(fetched.withColumn("listing", listing), "replies")
        replies = fetched if replies is None else replies.unionByName(fetched)
        page = F.when(F.col("status") == 200, F.try_parse_json("body"))
        more = F.greatest(F.try_variant_get(page, "$.totalPages", "int"), F.try_variant_get(page, "$.nextPage", "int"))
        known = replies.groupBy("entity", "listing").agg(F.max("page").alias("read"), F.max(more).alias("last"))
        requests = known.where(F.col("last") > F.col("read")).select("entity", "listing", F.explode(F.expr("sequence(read + 1, last)")).alias("page"))
    return replies


def listed_records(replies: DataFrame) -> DataFrame:
    """``(entity, listing, page, position, item)``: the objects on the whole pages among polled replies."""
    pages = replies.where(F.col("status") == 200).select("entity", "listing", "page", F.posexplode(page_items()).alias("position", "item"))
    return pages.where(F.try_variant_get("item", "$", "map<string,variant>").isNotNull())


def records_to_publish(records: DataFrame) -> DataFrame:
    """Each listed record as a message of its own, in order of listing, page and position.

    Records that are equal as JSON get the same text, so another poll of an unchanged upstream adds no new body.
    """
    value = F.encode(canonical_variant("item"), "UTF-8")
    return records.select("entity", F.lit(None).cast("binary").alias("key"), value.alias("value"), F.struct("listing", "page", "position").alias("order"))


def good_pages(pages: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is a JSON object holding an ``items`` array.

    Adds ``items``, the array as variants.
    """
    parsed = F.try_parse_json("body")
    items = F.try_variant_get(parsed, "$.items", "array<variant>")
    return pages.where(F.col("status") == 200).withColumn("items", items).where(F.col("items").isNotNull())


def first_good_pages(pages: DataFrame) -> DataFrame:
    """The first good response of each (entity, page), by fetch time then page id."""
    good = good_pages(pages)
    row = F.struct(*[F.col(c) for c in good.columns])
    return good.groupBy("entity", "page").agg(F.min_by(row, F.struct("fetched_at", "page_id")).alias("_r")).select("_r.*")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per object item of each page's first good response."""
    first = first_good_pages(pages)
    items = first.select("entity", "page", F.posexplode("items").alias("position", "item"))
    is_object = F.try_variant_get(F.col("item"), "$", "map<string,variant>").isNotNull()
    return items.where(is_object).select(
        "entity",
        F.col("page").cast("int").alias("page"),
        F.col("position").cast("int").alias("position"),
        F.to_json("item").alias("record"),
        F.try_variant_get("item", "$._id", "string").alias("_id"),
        F.try_variant_get("item", "$.name", "string").alias("name"),
    )


def fetch_completeness(pages: DataFrame) -> DataFrame:
    """Per entity: requests, pages requested, good and failed pages, items and retries."""
    req = pages.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("page").alias("n_pages"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
    )
    good = first_good_pages(pages).groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_good"), F.sum(F.size("items")).alias("n_items")
    )
    out = req.join(good, "entity", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "entity",
        "n_requests",
        "n_pages",
        F.coalesce("n_good", zero).alias("n_good"),
        (F.col("n_pages") - F.coalesce("n_good", zero)).alias("n_failed"),
        F.coalesce("n_items", zero).cast("bigint").alias("n_items"),
        "n_retries",
    )


def responses_to_publish(pages: DataFrame) -> DataFrame:
    """Each successful response body as a message for its entity's topic, unchanged.

    Columns ``page_id, topic, key, value`` plus ``order`` (fetch time, then
    page id) for appending in arrival order.
    """
    ok = pages.where(F.col("status").between(200, 299) & F.col("body").isNotNull())
    return ok.select(
        "page_id",
        F.concat(F.lit("feed."), F.col("entity")).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode("body", "UTF-8").alias("value"),
        F.struct("fetched_at", "page_id").alias("order"),
    )

