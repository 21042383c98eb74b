WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id)
SELECT row_number() OVER (ORDER BY ts_ms DESC NULLS LAST, session_id ASC NULLS LAST,
                                   url ASC NULLS LAST, brand_name ASC NULLS LAST) AS position,
       session_id, url, brand_name, ts_ms
FROM views
