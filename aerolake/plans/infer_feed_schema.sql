-- Per topic and top-level field of the records of the distinct bodies: the
-- merged JSON type and how often the field is present non-null and null.
WITH m AS (
  SELECT topic, value FROM airport_messages
  UNION ALL SELECT topic, value FROM airspace_messages
  UNION ALL SELECT topic, value FROM obstacle_messages
), raw AS (
  SELECT DISTINCT topic, value FROM m WHERE value IS NOT NULL
), v AS (
  SELECT topic, txt FROM (SELECT topic, try(decode(value)) AS txt FROM raw)
  WHERE txt IS NOT NULL AND json_valid(txt)
), recs AS (
  SELECT topic, txt AS rec FROM v WHERE json_type(txt) = 'OBJECT'
  UNION ALL
  SELECT topic, e AS rec
  FROM (SELECT topic, unnest(json_extract(txt, '$[*]')) AS e FROM v WHERE json_type(txt) = 'ARRAY')
  WHERE json_type(e) = 'OBJECT'
), kv AS (
  SELECT r.topic, j.key AS field, j.type AS jt FROM recs r, json_each(r.rec) j
), kinds AS (
  SELECT topic, field,
         CASE WHEN jt IN ('BIGINT', 'UBIGINT') THEN 'int' WHEN jt = 'DOUBLE' THEN 'num'
              WHEN jt = 'BOOLEAN' THEN 'bool' WHEN jt = 'OBJECT' THEN 'object'
              WHEN jt = 'ARRAY' THEN 'array' WHEN jt = 'NULL' THEN 'null' ELSE 'string' END AS kind
  FROM kv
)
SELECT topic, field,
       CASE
         WHEN count(*) FILTER (WHERE kind <> 'null') = 0 THEN 'string'
         WHEN bool_and(kind IN ('int', 'null')) THEN 'bigint'
         WHEN bool_and(kind IN ('int', 'num', 'null')) THEN 'double'
         WHEN bool_and(kind IN ('bool', 'null')) THEN 'boolean'
         WHEN bool_and(kind IN ('object', 'null')) THEN 'struct'
         WHEN bool_and(kind IN ('array', 'null')) THEN 'array'
         ELSE 'string'
       END AS json_type,
       count(*) FILTER (WHERE kind <> 'null') AS n_records,
       count(*) FILTER (WHERE kind = 'null') AS n_null
FROM kinds
GROUP BY topic, field
