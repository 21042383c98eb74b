WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id)
SELECT DATE '1970-01-01' + CAST(floor((ts_ms + 10800000) / 86400000.0) AS INTEGER) AS day, brand_name, count(*) AS views, count(DISTINCT session_id) AS sessions
FROM views WHERE ts_ms IS NOT NULL GROUP BY ALL
