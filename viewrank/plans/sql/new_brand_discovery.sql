WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
p AS (SELECT DISTINCT session_id, brand_name, DATE '1970-01-01' + CAST(floor((ts_ms + 10800000) / 86400000.0) AS INTEGER) AS day FROM views
      WHERE brand_name IS NOT NULL AND session_id IS NOT NULL AND ts_ms IS NOT NULL),
firsts AS (SELECT session_id, brand_name, min(day) AS day FROM p GROUP BY ALL),
n AS (SELECT day, count(*) AS new_pairs FROM firsts GROUP BY day),
a AS (SELECT day, count(*) AS active_pairs FROM p GROUP BY day)
SELECT a.day, coalesce(n.new_pairs, 0) AS new_pairs, a.active_pairs FROM a LEFT JOIN n USING (day)
