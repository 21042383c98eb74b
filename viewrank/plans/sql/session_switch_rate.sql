WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
nx AS (SELECT session_id, brand_name, lead(brand_name) OVER w AS next_brand, lead(1) OVER w AS has_next
       FROM views
       WINDOW w AS (PARTITION BY session_id
                    ORDER BY ts_ms ASC NULLS FIRST, url ASC NULLS FIRST, brand_name ASC NULLS FIRST))
SELECT session_id, count(*) FILTER (WHERE has_next IS NOT NULL) AS steps,
       count(*) FILTER (WHERE has_next IS NOT NULL AND brand_name IS DISTINCT FROM next_brand) AS switches,
       CASE WHEN count(*) FILTER (WHERE has_next IS NOT NULL) > 0
            THEN CAST(count(*) FILTER (WHERE has_next IS NOT NULL AND brand_name IS DISTINCT FROM next_brand) AS DOUBLE)
                 / count(*) FILTER (WHERE has_next IS NOT NULL) END AS switch_rate
FROM nx GROUP BY session_id
