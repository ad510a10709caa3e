"""Runnable jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder of the Parquet message logs
(``airport_messages.parquet`` and the like, plus ``api_pages.parquet``).
Settings come from the session (see :mod:`aerolake.sources`):
``aerolake.source.format`` / ``aerolake.kafka.bootstrap.servers`` to read
Kafka instead, ``aerolake.store.path`` / ``aerolake.store.format`` for the
table store. Without a store path each call writes to a new folder under
``spark.checkpoint.dir``.

Jobs that write tables return what they wrote, read back from the store.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.routes import points_near_routes, route_legs
from aerolake.plans import changes, conflicts, feeds, history, learning, names, reconcile, spatial, tiles, views
from aerolake.plans import refresh as rf
from aerolake.session import apply_recommended_conf, table_exists
from aerolake.sources import api
from aerolake.sources.buckets import read_buckets
from aerolake.streaming import jobs as streams
from aerolake.streaming import silence
from aerolake.sources.store import SERVED, Store, read_collection
from aerolake.sources.topics import ENTITIES, TopicSource, append_messages, read_topic


def _setup(spark: SparkSession, source_dir: str) -> tuple[TopicSource, Store]:
    apply_recommended_conf(spark)
    return TopicSource.from_conf(spark, source_dir), Store.from_conf(spark)


# --- RAW -------------------------------------------------------------------


def _raw(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    source, store = _setup(spark, source_dir)
    return rf.write_raw(spark, source, store, entity)


def airports_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct airport message bodies at their first arrival; replaces airports_raw."""
    return _raw(spark, source_dir, "airports")


def airspaces_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct airspace message bodies at their first arrival; replaces airspaces_raw."""
    return _raw(spark, source_dir, "airspaces")


def obstacles_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct obstacle message bodies at their first arrival; replaces obstacles_raw."""
    return _raw(spark, source_dir, "obstacles")


# --- PROCESSED ---------------------------------------------------------------


def _processed(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    source, store = _setup(spark, source_dir)
    rf.write_raw(spark, source, store, entity)
    return rf.write_processed(store, entity)


def airports_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed airports, one per name, from the stored airports RAW table."""
    return _processed(spark, source_dir, "airports")


def airspaces_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed airspaces, one per name, from the stored airspaces RAW table."""
    return _processed(spark, source_dir, "airspaces")


def obstacles_processed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed obstacles, one per name, from the stored obstacles RAW table."""
    return _processed(spark, source_dir, "obstacles")


# --- GOLD --------------------------------------------------------------------


def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    source, store = _setup(spark, source_dir)
    rf.refresh(spark, source, store, rf.GOLD_INPUTS[name], gold=[name])
    return store.read(name)


def airport_obstacles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport/obstacle pairs under 5 km with their great-circle distance."""
    return _gold(spark, source_dir, "airport_obstacles")


def airport_airspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports under 30 km from an airspace's first vertex, with the distance."""
    return _gold(spark, source_dir, "airport_airspaces")


# --- whole jobs ----------------------------------------------------------------


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the eight RAW, PROCESSED and GOLD tables; one row count per table."""
    source, store = _setup(spark, source_dir)
    return rf.full_refresh(spark, source, store)


def collection_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each of the eight tables a full refresh writes."""
    return full_refresh(spark, source_dir)


def legacy_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older job: parsed RAW tables as columns, then PROCESSED; no GOLD. Row counts."""
    source, store = _setup(spark, source_dir)
    return rf.legacy_refresh(spark, source, store)


def _parsed_raw(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    from aerolake.plans.layers import parsed_raw_table
    from aerolake.sources.topics import read_topic

    source, store = _setup(spark, source_dir)
    df = parsed_raw_table(read_topic(spark, source, entity), entity)
    return store.write_and_read(df, rf.PARSED_RAW[entity])


def airports_raw_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older RAW layer for airports: first record per name, stored as columns."""
    return _parsed_raw(spark, source_dir, "airports")


def airspaces_raw_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older RAW layer for airspaces: first record per name, stored as columns."""
    return _parsed_raw(spark, source_dir, "airspaces")


def obstacles_raw_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older RAW layer for obstacles: first record per name, stored as columns."""
    return _parsed_raw(spark, source_dir, "obstacles")


def collection_scan(spark: SparkSession, source_dir: str, collection: str = "airport_obstacles") -> DataFrame:
    """Every row of one published collection as the latest full refresh stored it."""
    return _published(spark, source_dir, collection)


def _published(spark: SparkSession, source_dir: str, collection: str) -> DataFrame:
    """A collection of the configured store; a full refresh runs first only where the store has no such table."""
    source, store = _setup(spark, source_dir)
    if collection in SERVED and not store.has(collection):
        rf.full_refresh(spark, source, store)
    return read_collection(store, collection)


def gold_changes(spark: SparkSession, source_dir: str, since: datetime = datetime(2026, 3, 8, tzinfo=timezone.utc)) -> DataFrame:
    """Airport pairs that appeared, vanished or moved since the messages before ``since``."""
    source, _ = _setup(spark, source_dir)
    topics = {e: read_topic(spark, source, e) for e in ENTITIES}
    return changes.gold_changes(topics, since, {"airport_airspaces": ("airspaces", 30.0), "airport_obstacles": ("obstacles", 5.0)})


# --- views and reports over PROCESSED and GOLD ------------------------------------


def _built(spark: SparkSession, source_dir: str, entities, gold=()) -> Store:
    """Refresh the tables a report needs and return the store holding them."""
    source, store = _setup(spark, source_dir)
    rf.refresh(spark, source, store, entities, gold=list(gold))
    return store


def _processed_tables(spark: SparkSession, source_dir: str, *entities: str) -> list[DataFrame]:
    store = _built(spark, source_dir, entities)
    return [store.read(rf.PROCESSED[e]) for e in entities]


def map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, country and coordinates of every processed airport (the map layer)."""
    (airports,) = _processed_tables(spark, source_dir, "airports")
    return views.map_points(airports)


def map_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounding box of all airport points (the map's fit-to-data view)."""
    (airports,) = _processed_tables(spark, source_dir, "airports")
    return views.map_extent(airports)


def json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports as JSON documents without ``_id``."""
    (airports,) = _processed_tables(spark, source_dir, "airports")
    return views.json_export(airports)


def preview(spark: SparkSession, source_dir: str, collection: str = "airport_obstacles", n: int = 5) -> DataFrame:
    """First rows of a collection in a repeatable order."""
    orders = {
        "airport_obstacles": ["airport_name", "obstacle_name"],
        "airport_airspaces": ["airport_name", "airspace_name"],
        "airports_processed": ["name"],
        "airspaces_processed": ["name"],
        "obstacles_processed": ["name"],
    }
    return views.preview(_published(spark, source_dir, collection), orders[collection], n)


def airport_geojson_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """GeoJSON point features of airports with a valid point."""
    (airports,) = _processed_tables(spark, source_dir, "airports")
    return views.airport_geojson(airports)


def country_extents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country: airport count and bounding box."""
    (airports,) = _processed_tables(spark, source_dir, "airports")
    return views.country_extents(airports)


def top_countries_by_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten countries with the most processed airports."""
    (airports,) = _processed_tables(spark, source_dir, "airports")
    return views.top_countries(airports)


def gold_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport/airspace pairs per airport country and airspace type."""
    store = _built(spark, source_dir, ("airports", "airspaces"), ["airport_airspaces"])
    return views.gold_type_counts(store.read("airport_airspaces"))


def country_obstacle_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, airports with an obstacle under 5 km and their share."""
    store = _built(spark, source_dir, ("airports", "obstacles"), ["airport_obstacles"])
    return views.country_obstacle_exposure(store.read(rf.PROCESSED["airports"]), store.read("airport_obstacles"))


def airports_without_obstacles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports with a usable position and no obstacle under 5 km."""
    store = _built(spark, source_dir, ("airports", "obstacles"), ["airport_obstacles"])
    return views.airports_without_obstacles(store.read(rf.PROCESSED["airports"]), store.read("airport_obstacles"))


def airspaces_without_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airspaces whose first vertex has no airport under 30 km."""
    store = _built(spark, source_dir, ("airports", "airspaces"), ["airport_airspaces"])
    return views.airspaces_without_airports(store.read(rf.PROCESSED["airspaces"]), store.read("airport_airspaces"))


def _obstacle_pairs(spark: SparkSession, source_dir: str):
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return airports, obstacles, views.obstacle_pairs(airports, obstacles)


def airport_obstacle_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport: obstacles under 5 km, nearest, tallest and lit."""
    airports, _, pairs = _obstacle_pairs(spark, source_dir)
    return views.airport_obstacle_summary(airports, pairs)


def obstacle_clearance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport/obstacle pair under 5 km: obstacle top above the airport."""
    _, _, pairs = _obstacle_pairs(spark, source_dir)
    return views.obstacle_clearance(pairs)


def tall_obstacles_near_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport, the three tallest obstacles under 5 km."""
    _, _, pairs = _obstacle_pairs(spark, source_dir)
    return views.tall_obstacles_near_airports(pairs)


def radius_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport/obstacle pair counts under 1, 2, 5, 10, 20 and 30 km."""
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return views.radius_sweep(airports, obstacles)


def close_airport_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Differently named airports under 1 km apart."""
    (airports,) = _processed_tables(spark, source_dir, "airports")
    return views.close_airport_pairs(airports)


def airport_dossiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One document per airport with all its airspaces and obstacles; replaces the ``airport_dossiers`` table."""
    store = _built(spark, source_dir, ENTITIES, rf.GOLD)
    documents = views.airport_dossiers(store.read(rf.PROCESSED["airports"]), *[store.read(name) for name in rf.GOLD])
    return store.write_and_read(documents, "airport_dossiers")


def map_tile_pyramid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports and obstacles counted per web-map tile at zoom levels 0 to 14."""
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return tiles.map_tile_pyramid({"airport": airports, "obstacle": obstacles})


def misspelt_name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names of one entity and country that differ by case, spaces or one typing error only."""
    tables = _processed_tables(spark, source_dir, *ENTITIES)
    return names.misspelt_name_groups(dict(zip(("airport", "airspace", "obstacle"), tables)))


def obstacle_density_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Obstacle counts per one-degree cell."""
    (obstacles,) = _processed_tables(spark, source_dir, "obstacles")
    return views.obstacle_density_grid(obstacles)


def invalid_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed airports and obstacles whose coordinates cannot be placed."""
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return views.invalid_coordinates(airports, obstacles)


def measurement_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elevation and height measurements by state, unit and datum code."""
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return views.measurement_census(airports, obstacles)


def airspace_limit_inversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airspaces whose lower limit lies above the upper limit in one unit."""
    (airspaces,) = _processed_tables(spark, source_dir, "airspaces")
    return views.airspace_limit_inversions(airspaces)


# --- feed reports over the messages ---------------------------------------------------


def _topics(spark: SparkSession, source_dir: str, entities=tuple(ENTITIES)) -> DataFrame:
    source, _ = _setup(spark, source_dir)
    return feeds.union_topics({e: read_topic(spark, source, e) for e in entities})


def _raw_by_topic(spark: SparkSession, source_dir: str) -> tuple[Store, DataFrame]:
    source, store = _setup(spark, source_dir)
    frames = rf._parallel(lambda e: rf.write_raw(spark, source, store, e).withColumn("topic", F.lit(ENTITIES[e][0])), list(ENTITIES))
    return store, feeds.union_topics(dict(zip(ENTITIES, frames)))


def malformed_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages whose body is not a record or an array of records, with the reason.

    Writes them to the ``quarantine`` table; accepted messages are untouched.
    """
    _, store = _setup(spark, source_dir)
    return store.write_and_read(feeds.malformed_messages(_topics(spark, source_dir)), "quarantine")


def partition_offset_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic partition: offset range, message count, gaps and time range."""
    return feeds.partition_offset_ranges(_topics(spark, source_dir))


def late_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages more than five minutes behind earlier messages of their partition."""
    return feeds.late_messages(_topics(spark, source_dir))


def canonical_payload_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Message bodies grouped by JSON meaning rather than exact text."""
    return feeds.canonical_payload_dedup(_topics(spark, source_dir))


def name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names shared by different entity ids, which dedup by name merges."""
    return feeds.name_conflicts(_topics(spark, source_dir))


def infer_feed_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic: every top-level field, its merged JSON type and fill counts."""
    _, raw = _raw_by_topic(spark, source_dir)
    return feeds.infer_feed_schema(raw)


def unknown_fields_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic: top-level fields the jobs do not read."""
    _, raw = _raw_by_topic(spark, source_dir)
    return feeds.unknown_fields_report(raw, {t: e for e, (t, _) in ENTITIES.items()})


def feed_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic: volume, duplication, rejects and names through RAW and PROCESSED."""
    source, store = _setup(spark, source_dir)
    rf.refresh(spark, source, store, list(ENTITIES), gold=[])
    raw = feeds.union_topics({e: store.read(rf.RAW[e]).withColumn("topic", F.lit(t)) for e, (t, _) in ENTITIES.items()})
    counts = rf._parallel(lambda e: store.read(rf.PROCESSED[e]).count(), list(ENTITIES))
    processed = spark.createDataFrame([(ENTITIES[e][0], n) for e, n in zip(ENTITIES, counts)], "topic string, n_processed bigint")
    return feeds.feed_quality_summary(_topics(spark, source_dir), raw, processed)


def approx_distinct_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct record names per topic (HyperLogLog++)."""
    return feeds.approx_distinct_names(_topics(spark, source_dir))


def approx_heavy_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names carried by more than 1% of obstacle records."""
    return feeds.approx_heavy_names(_topics(spark, source_dir, ("obstacles",)))


def approx_height_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate obstacle height percentiles per obstacle type."""
    (obstacles,) = _processed_tables(spark, source_dir, "obstacles")
    return feeds.approx_height_quantiles(obstacles)


def approx_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated airport/obstacle pairs under 5 km per country, from a sample."""
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return feeds.approx_pair_counts(airports, obstacles)


# --- entity history -----------------------------------------------------------------------


def entity_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity id, each distinct record version with first/last publication."""
    return history.entity_versions(_topics(spark, source_dir))


def poll_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per six-minute window, airport names that appeared or changed."""
    return history.poll_change_feed(_topics(spark, source_dir, ("airports",)))


def entity_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of airports, merged into the ``airports_history`` table."""
    _, store = _setup(spark, source_dir)
    msgs = _topics(spark, source_dir, ("airports",))
    return history.merge_history(spark, store.path("airports_observations"), store.path("airports_history"), msgs)


def processed_merge_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports upserted by name, keeping each name's most recent record.

    The messages are merged as one batch into the ``airports_latest`` table,
    bucketed by name; later batches merge the same way, in any split or
    order, and a repeated batch changes nothing.
    """
    _, store = _setup(spark, source_dir)
    batch = history.latest_records(_topics(spark, source_dir, ("airports",)))
    path = store.path("airports_latest")
    streams.merge_first(spark, path, batch, order=history.TIME_ORDER, keep="last")
    return read_buckets(spark, path).drop("_bucket", *history.TIME_ORDER)


# --- the paged API ------------------------------------------------------------------------


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/api_pages.parquet")


def flatten_api_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per item of each page's first good response; appended to the topic logs."""
    _, store = _setup(spark, source_dir)
    flat = store.write_and_read(api.flatten_pages(_pages(spark, source_dir)), "flat_records")
    log = TopicSource("parquet", store.path("topic_log"))
    for entity in ENTITIES:
        rows = flat.where(F.col("entity") == entity).select(
            F.lit(None).cast("binary").alias("key"), F.encode("record", "UTF-8").alias("value"), F.struct("page", "position").alias("order")
        )
        append_messages(rows, log, entity)
    return flat


def fetch_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity: how complete the paged API fetch is."""
    return api.fetch_completeness(_pages(spark, source_dir))


def publish_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful response bodies as messages, appended unchanged to their topic logs."""
    _, store = _setup(spark, source_dir)
    msgs = store.write_and_read(api.responses_to_publish(_pages(spark, source_dir)), "published_responses")
    log = TopicSource("parquet", store.path("topic_log"))
    for entity, (topic, _) in ENTITIES.items():
        append_messages(msgs.where(F.col("topic") == topic), log, entity)
    return msgs.select("page_id", "topic", "key", "value")


def _upstream(spark: SparkSession, source_dir: str) -> Callable[[DataFrame], DataFrame]:
    """How pages are requested: from the server, or from ``upstream_replies.parquet`` where the folder has recorded replies."""
    recorded = f"{source_dir}/upstream_replies.parquet"
    if table_exists(spark, recorded):
        return api.recorded_upstream(spark.read.parquet(recorded))
    key = spark.conf.get("aerolake.fetch.api_key", None)
    header = spark.conf.get("aerolake.fetch.api_key_header", "x-api-key")
    return lambda requests: api.fetch_pages(requests, {header: key} if key else {}, attempts=api.ATTEMPTS)


def feed_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page of the listings in ``feed_endpoints``, with all attempts, kept as the ``fetched_pages`` table.

    The API key comes from ``aerolake.fetch.api_key``, sent in the header named
    by ``aerolake.fetch.api_key_header`` (``x-api-key`` by default).
    """
    _, store = _setup(spark, source_dir)
    endpoints = spark.read.parquet(f"{source_dir}/feed_endpoints.parquet")
    return store.write_and_read(api.poll_listings(endpoints, _upstream(spark, source_dir)), "fetched_pages")


def poll_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole cycle: fetch every listing, publish its records, and rebuild the eight tables from them; row counts.

    Records go to Kafka where that is the source, else to message logs of their own in the store.
    """
    source, store = _setup(spark, source_dir)
    topics = source if source.format == "kafka" else TopicSource("parquet", store.path("polled_topics"))
    return rf.poll_refresh(spark, feed_fetch(spark, source_dir), topics, store)


def upstream_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities that only the upstream or only the topics have, and fields in which they differ."""
    listed = api.listed_records(feed_fetch(spark, source_dir))
    return reconcile.upstream_reconciliation(listed, _topics(spark, source_dir))


# --- spatial reports ----------------------------------------------------------------------


def airspace_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounding box and vertex count of each processed airspace geometry."""
    (airspaces,) = _processed_tables(spark, source_dir, "airspaces")
    return spatial.airspace_bounds(airspaces)


def airspace_bbox_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of airspaces whose boxes and vertical ranges overlap."""
    (airspaces,) = _processed_tables(spark, source_dir, "airspaces")
    return spatial.airspace_bbox_overlaps(airspaces)


def route_obstacles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Obstacles less than 5 km from the route of each planned flight, with their distance and place along it."""
    (obstacles,) = _processed_tables(spark, source_dir, "obstacles")
    legs = route_legs(spark.read.parquet(f"{source_dir}/flight_plans.parquet"), "flight_id")
    obstacles = obstacles.select(F.col("name").alias("obstacle_name"), "type", "latitude", "longitude")
    return points_near_routes(legs, obstacles, "flight_id", ("latitude", "longitude"), 5.0, ["obstacle_name", "type"])


def airspace_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of airspaces that share ground and heights, with the heights they share."""
    (airspaces,) = _processed_tables(spark, source_dir, "airspaces")
    return conflicts.airspace_conflicts(airspaces)


def airspace_obstacle_heights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airspace, the tallest obstacle inside it and whether it reaches the lower limit."""
    obstacles, airspaces = _processed_tables(spark, source_dir, "obstacles", "airspaces")
    return conflicts.airspace_obstacle_heights(obstacles, airspaces)


def airports_inside_airspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports inside an airspace polygon."""
    airports, airspaces = _processed_tables(spark, source_dir, "airports", "airspaces")
    return spatial.airports_inside_airspaces(airports, airspaces)


def obstacles_inside_airspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Obstacles inside an airspace polygon, with their height."""
    obstacles, airspaces = _processed_tables(spark, source_dir, "obstacles", "airspaces")
    return spatial.obstacles_inside_airspaces(obstacles, airspaces)


def airport_airspace_outline_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports within 30 km of an airspace outline or inside it."""
    airports, airspaces = _processed_tables(spark, source_dir, "airports", "airspaces")
    return spatial.airport_airspace_outline_distance(airports, airspaces)


def nearest_obstacle_per_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each airport, the nearest obstacle at any distance."""
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return spatial.nearest_obstacle_per_airport(airports, obstacles)


def airport_knn_obstacles(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each airport, its five nearest obstacles at any distance."""
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return spatial.airport_knn_obstacles(airports, obstacles)


def nearest_airport_per_obstacle(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each obstacle, the nearest airport at any distance."""
    airports, obstacles = _processed_tables(spark, source_dir, "airports", "obstacles")
    return spatial.nearest_airport_per_obstacle(airports, obstacles)


def nearest_airspace_vertex(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each airport, the airspace whose first vertex is nearest."""
    airports, airspaces = _processed_tables(spark, source_dir, "airports", "airspaces")
    return spatial.nearest_airspace_vertex(airports, airspaces)


def airport_elevation_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing airport elevations estimated from the five nearest known ones."""
    (airports,) = _processed_tables(spark, source_dir, "airports")
    return spatial.airport_elevation_imputation(airports)


# --- groupings and models -------------------------------------------------------------------


def obstacle_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of three or more obstacles linked under 500 m apart."""
    (obstacles,) = _processed_tables(spark, source_dir, "obstacles")
    return learning.obstacle_clusters(obstacles)


def obstacle_hub_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Obstacle positions split into spatial hubs by spherical k-means."""
    (obstacles,) = _processed_tables(spark, source_dir, "obstacles")
    return learning.obstacle_hubs(obstacles)


def obstacle_type_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Obstacle type predicted from name, height and lighting; disagreements flagged."""
    (obstacles,) = _processed_tables(spark, source_dir, "obstacles")
    return learning.obstacle_type_check(obstacles)


# --- streaming ----------------------------------------------------------------------------


def incremental_raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming RAW: each topic's distinct bodies so far, kept across runs and restarts."""
    source, store = _setup(spark, source_dir)
    for entity in ENTITIES:
        streams.ingest_raw_stream(spark, source, store, entity)
    return streams.read_raw_streams(spark, store)


def poll_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per topic in six-minute event-time windows, late ones included."""
    source, store = _setup(spark, source_dir)
    streams.stream_window_counts(spark, source, store)
    return streams.window_counts(spark, store)


def stream_processed_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """airports_processed kept current from the airport topic read as a stream."""
    source, store = _setup(spark, source_dir)
    streams.stream_processed(spark, source, store, "airports")
    return streams.read_processed_stream(spark, store, "airports")


def stream_airport_obstacles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport/obstacle GOLD table kept current as both topics stream in."""
    source, store = _setup(spark, source_dir)
    streams.stream_gold(spark, source, store, "airport_obstacles")
    return streams.read_gold_stream(spark, store, "airport_obstacles")


def stream_airport_airspaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport/airspace GOLD table kept current as both topics stream in."""
    source, store = _setup(spark, source_dir)
    streams.stream_gold(spark, source, store, "airport_airspaces")
    return streams.read_gold_stream(spark, store, "airport_airspaces")


def silent_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities that a topic stopped publishing for over three days, from the topics read as streams."""
    source, store = _setup(spark, source_dir)
    return silence.silent_entities(spark, source, store)
