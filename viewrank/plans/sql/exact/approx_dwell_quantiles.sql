WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
g AS (SELECT brand_name, lead(ts_ms) OVER w - ts_ms AS dwell FROM views WINDOW w AS (PARTITION BY session_id
               ORDER BY ts_ms ASC NULLS FIRST, url ASC NULLS FIRST, brand_name ASC NULLS FIRST))
SELECT brand_name, count(*) AS n, list_sort(list(dwell)) AS dwells
FROM g WHERE dwell IS NOT NULL GROUP BY brand_name
