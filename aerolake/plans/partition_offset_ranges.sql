-- Per topic partition: offset range, message count, offsets missing inside the range, time range.
SELECT topic, "partition",
       min("offset") AS min_offset,
       max("offset") AS max_offset,
       count(*) AS n_messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       min("timestamp") AS min_ts,
       max("timestamp") AS max_ts
FROM (
  SELECT topic, "partition", "offset", "timestamp" FROM airport_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM airspace_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM obstacle_messages
) AS m
GROUP BY topic, "partition"
