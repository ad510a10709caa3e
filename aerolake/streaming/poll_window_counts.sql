-- Messages per topic and six-minute event-time window aligned to 00:00 UTC:
-- count, distinct non-NULL bodies and NULL bodies.
WITH m AS (
  SELECT topic, "timestamp", value FROM airport_messages
  UNION ALL SELECT topic, "timestamp", value FROM airspace_messages
  UNION ALL SELECT topic, "timestamp", value FROM obstacle_messages
), w AS (
  SELECT topic, time_bucket(INTERVAL 6 MINUTE, "timestamp") AS window_start, value FROM m
)
SELECT topic, window_start, window_start + INTERVAL 6 MINUTE AS window_end,
       count(*) AS n_messages,
       count(DISTINCT value) AS n_distinct_values,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values
FROM w
GROUP BY topic, window_start
