-- Names shared by records with two or more distinct _id values, per topic,
-- over the records of every message (objects, and object elements of arrays).
WITH m AS (
  SELECT topic, value FROM airport_messages
  UNION ALL SELECT topic, value FROM airspace_messages
  UNION ALL SELECT topic, value FROM obstacle_messages
), t AS (
  SELECT topic, try(decode(value)) AS txt FROM m WHERE value IS NOT NULL
), v AS (
  SELECT topic, txt FROM t WHERE txt IS NOT NULL AND json_valid(txt)
), recs AS (
  SELECT topic, txt AS rec FROM v WHERE json_type(txt) = 'OBJECT'
  UNION ALL
  SELECT topic, e AS rec
  FROM (SELECT topic, unnest(json_extract(txt, '$[*]')) AS e FROM v WHERE json_type(txt) = 'ARRAY')
  WHERE json_type(e) = 'OBJECT'
)
SELECT topic,
       json_extract_string(rec, '$.name') AS name,
       count(DISTINCT json_extract_string(rec, '$._id')) AS n_ids,
       count(*) AS n_records,
       count(DISTINCT json_extract_string(rec, '$.country')) AS n_countries
FROM recs
GROUP BY topic, json_extract_string(rec, '$.name')
HAVING count(DISTINCT json_extract_string(rec, '$._id')) >= 2
