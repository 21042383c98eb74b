WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id)
SELECT CASE GROUPING("partition", brand_name) WHEN 0 THEN 'day_brand' WHEN 1 THEN 'day'
            WHEN 2 THEN 'brand' ELSE 'all' END AS level,
       "partition" AS day, brand_name, count(*) AS views
FROM views GROUP BY CUBE ("partition", brand_name)
