WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id)
SELECT brand_name, session_id, count(*) AS views,
       CAST(row_number() OVER (PARTITION BY brand_name
            ORDER BY count(*) DESC, session_id ASC NULLS LAST) AS INTEGER) AS "rank"
FROM views WHERE brand_name IS NOT NULL GROUP BY brand_name, session_id QUALIFY "rank" <= 10
