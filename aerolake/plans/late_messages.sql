-- Messages whose timestamp lags more than 300 s behind the greatest timestamp
-- of earlier offsets in the same topic partition.
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" FROM airport_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM airspace_messages
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM obstacle_messages
), scanned AS (
  SELECT *, max("timestamp") OVER (
      PARTITION BY topic, "partition" ORDER BY "offset"
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM m
)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM scanned
WHERE (epoch_us(high) - epoch_us("timestamp")) / 1e6 > 300
