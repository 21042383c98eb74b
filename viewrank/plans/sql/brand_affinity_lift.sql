WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
sb AS (SELECT DISTINCT session_id, brand_name FROM views
       WHERE session_id IS NOT NULL AND brand_name IS NOT NULL),
pairs AS (SELECT a.brand_name AS brand_a, b.brand_name AS brand_b, count(*) AS sessions
          FROM sb a JOIN sb b ON a.session_id = b.session_id AND a.brand_name < b.brand_name
          GROUP BY ALL),
reach AS (SELECT brand_name, count(*) AS n FROM sb GROUP BY brand_name),
total AS (SELECT count(DISTINCT session_id) AS s FROM sb)
SELECT p.brand_a, p.brand_b, p.sessions,
       CAST(p.sessions * total.s AS DOUBLE) / (ra.n * rb.n) AS lift
FROM pairs p JOIN reach ra ON ra.brand_name = p.brand_a
             JOIN reach rb ON rb.brand_name = p.brand_b, total
