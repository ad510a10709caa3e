-- Per topic: top-level record fields of the distinct bodies that the jobs do
-- not read, with the records holding them and the bodies holding such records.
WITH m AS (
  SELECT topic, value FROM airport_messages
  UNION ALL SELECT topic, value FROM airspace_messages
  UNION ALL SELECT topic, value FROM obstacle_messages
), raw AS (
  SELECT DISTINCT topic, value FROM m WHERE value IS NOT NULL
), v AS (
  SELECT topic, value, txt FROM (SELECT topic, value, try(decode(value)) AS txt FROM raw)
  WHERE txt IS NOT NULL AND json_valid(txt)
), recs AS (
  SELECT topic, value, txt AS rec FROM v WHERE json_type(txt) = 'OBJECT'
  UNION ALL
  SELECT topic, value, e AS rec
  FROM (SELECT topic, value, unnest(json_extract(txt, '$[*]')) AS e FROM v WHERE json_type(txt) = 'ARRAY')
  WHERE json_type(e) = 'OBJECT'
), keys AS (
  SELECT topic, value, unnest(json_keys(rec)) AS field FROM recs
)
SELECT topic, field, count(*) AS n_records, count(DISTINCT value) AS n_bodies
FROM keys
WHERE NOT (
  (topic = 'feed.airports' AND field IN ('name', 'country', 'lat', 'lon', 'elevation'))
  OR (topic = 'feed.airspaces' AND field IN ('name', 'type', 'lowerLimit_value', 'upperLimit_value', 'geometry'))
  OR (topic = 'feed.obstacles' AND field IN ('name', 'type', 'latitude', 'longitude', 'elevation', 'height'))
)
GROUP BY topic, field
