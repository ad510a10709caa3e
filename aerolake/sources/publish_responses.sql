-- One message per response with a 2xx status and a body: the body's UTF-8
-- bytes, unchanged and without key, for the entity's topic.
SELECT page_id, 'feed.' || entity AS topic, CAST(NULL AS BLOB) AS key, encode(body) AS value
FROM api_pages
WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
