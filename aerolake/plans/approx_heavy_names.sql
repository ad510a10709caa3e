-- Names (NULL and missing as one) carried by more than 1% of the obstacle
-- records of every message, with their exact counts.
WITH t AS (
  SELECT try(decode(value)) AS txt FROM obstacle_messages WHERE value IS NOT NULL
), v AS (
  SELECT txt FROM t WHERE txt IS NOT NULL AND json_valid(txt)
), recs AS (
  SELECT txt AS rec FROM v WHERE json_type(txt) = 'OBJECT'
  UNION ALL
  SELECT e AS rec
  FROM (SELECT unnest(json_extract(txt, '$[*]')) AS e FROM v WHERE json_type(txt) = 'ARRAY')
  WHERE json_type(e) = 'OBJECT'
), per AS (
  SELECT json_extract_string(rec, '$.name') AS name, count(*) AS n FROM recs GROUP BY 1
)
SELECT name, CAST(n AS DOUBLE) AS approx_count
FROM per
WHERE n > 0.01 * (SELECT count(*) FROM recs)
