-- Per entity: requests, pages requested, pages with a good response (status 200
-- and a JSON object body holding an items array), failed pages, items of the
-- first good response of each page (by fetched_at, then page_id), retries.
WITH good AS (
  SELECT entity, page, page_id, fetched_at,
         json_array_length(json_extract(body, '$.items')) AS n_items
  FROM api_pages
  WHERE status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
), first_good AS (
  SELECT entity, page, min((fetched_at, page_id)) AS first_key
  FROM good GROUP BY entity, page
), first_items AS (
  SELECT g.entity, g.page, g.n_items
  FROM good g JOIN first_good f
    ON g.entity = f.entity AND g.page = f.page AND (g.fetched_at, g.page_id) = f.first_key
), requested AS (
  SELECT entity, count(*) AS n_requests, count(DISTINCT page) AS n_pages,
         count(*) FILTER (WHERE attempt > 1) AS n_retries
  FROM api_pages GROUP BY entity
), per_entity AS (
  SELECT entity, count(*) AS n_good, sum(n_items) AS n_items FROM first_items GROUP BY entity
)
SELECT r.entity, r.n_requests, r.n_pages,
       coalesce(p.n_good, 0) AS n_good,
       r.n_pages - coalesce(p.n_good, 0) AS n_failed,
       coalesce(p.n_items, 0) AS n_items,
       r.n_retries
FROM requested r LEFT JOIN per_entity p ON r.entity = p.entity
