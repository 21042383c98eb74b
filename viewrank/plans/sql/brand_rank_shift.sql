WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
h AS (SELECT session_id, brand_name, CASE WHEN ts_ms < 1705395600000 THEN 1 ELSE 2 END AS half
      FROM views WHERE ts_ms IS NOT NULL),
top AS (SELECT session_id, half, brand_name FROM h GROUP BY session_id, half, brand_name
        QUALIFY row_number() OVER (PARTITION BY session_id, half
                                   ORDER BY count(*) DESC, brand_name ASC NULLS LAST) = 1)
SELECT a.session_id, a.brand_name AS first_top, b.brand_name AS second_top,
       a.brand_name IS DISTINCT FROM b.brand_name AS changed
FROM top a JOIN top b ON a.session_id IS NOT DISTINCT FROM b.session_id AND a.half = 1 AND b.half = 2
