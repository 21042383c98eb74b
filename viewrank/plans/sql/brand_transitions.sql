WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
nx AS (SELECT brand_name AS from_brand, lead(brand_name) OVER w AS to_brand, lead(1) OVER w AS has_next
       FROM views WINDOW w AS (PARTITION BY session_id
               ORDER BY ts_ms ASC NULLS FIRST, url ASC NULLS FIRST, brand_name ASC NULLS FIRST))
SELECT from_brand, to_brand, count(*) AS transitions
FROM nx WHERE has_next IS NOT NULL AND from_brand IS DISTINCT FROM to_brand GROUP BY ALL
