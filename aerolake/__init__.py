"""aerolake: Spark-native processing of aeronautical feeds.

Airport, airspace and obstacle records arrive as JSON messages on three
topics. The library turns them into three layers of tables:

* RAW: each distinct message body once, with its first arrival position;
* PROCESSED: typed records, one per name;
* GOLD: airport/airspace and airport/obstacle pairs within a great-circle
  radius, found with a grid equi-join instead of a cross join.

Sub-packages:

* ``functions``  column expressions (distance, geometry, JSON typing);
* ``operators``  DataFrame operators (dedup, record parsing, radius and
  nearest-neighbour joins, polygon tests, clustering, sketches);
* ``sources``    topic logs, HTTP pages and the table store;
* ``plans``      the layer jobs and reports built from the operators;
* ``streaming``  incremental versions of the RAW, PROCESSED and GOLD jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
