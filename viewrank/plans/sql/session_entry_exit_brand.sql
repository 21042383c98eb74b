WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
o AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ts_ms, url ASC NULLS FIRST, brand_name ASC NULLS FIRST) AS rf,
                row_number() OVER (PARTITION BY session_id ORDER BY ts_ms DESC, url DESC NULLS LAST, brand_name DESC NULLS LAST) AS rl
      FROM views WHERE ts_ms IS NOT NULL)
SELECT f.session_id, f.brand_name AS first_brand, l.brand_name AS last_brand, f.ts_ms AS first_ts, l.ts_ms AS last_ts
FROM o f JOIN o l ON f.session_id IS NOT DISTINCT FROM l.session_id AND f.rf = 1 AND l.rl = 1
