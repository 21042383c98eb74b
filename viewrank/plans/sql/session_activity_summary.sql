WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id)
SELECT session_id, count(*) AS view_rows, count(DISTINCT brand_name) AS brands,
       count(*) FILTER (WHERE brand_name IS NULL) AS unmatched,
       count(DISTINCT "partition") AS active_days, min(ts_ms) AS first_ts, max(ts_ms) AS last_ts
FROM views GROUP BY session_id
