-- Messages whose body is not a record or an array holding a record, with the
-- first reason that applies and the body size in bytes.
WITH m AS (
  SELECT topic, "partition", "offset", value FROM airport_messages
  UNION ALL SELECT topic, "partition", "offset", value FROM airspace_messages
  UNION ALL SELECT topic, "partition", "offset", value FROM obstacle_messages
), t AS (
  SELECT *, try(decode(value)) AS txt FROM m
), r AS (
  SELECT topic, "partition", "offset",
         CASE
           WHEN value IS NULL THEN 'null'
           WHEN txt IS NULL THEN 'encoding'
           WHEN regexp_full_match(txt, '\s*') THEN 'empty'
           WHEN NOT json_valid(txt) THEN 'not_json'
           WHEN json_type(txt) = 'OBJECT' THEN NULL
           WHEN json_type(txt) = 'ARRAY'
                AND list_contains(list_transform(json_extract(txt, '$[*]'), lambda x: json_type(x)), 'OBJECT') THEN NULL
           ELSE 'not_record'
         END AS reason,
         octet_length(value) AS size
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
