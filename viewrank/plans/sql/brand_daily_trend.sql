WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
f AS (SELECT brand_name, DATE '1970-01-01' + CAST(floor((ts_ms + 10800000) / 86400000.0) AS INTEGER) AS day FROM views
      WHERE brand_name IS NOT NULL AND ts_ms IS NOT NULL),
f2 AS (SELECT * FROM f WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'),
b AS (SELECT DISTINCT brand_name FROM f2),
d AS (SELECT CAST(x AS DATE) AS day
      FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY)) AS x)),
c AS (SELECT brand_name, day, count(*) AS views FROM f2 GROUP BY ALL),
g AS (SELECT b.brand_name, d.day, coalesce(c.views, 0) AS views
      FROM b CROSS JOIN d LEFT JOIN c ON c.brand_name = b.brand_name AND c.day = d.day)
SELECT brand_name, day, views,
       avg(views) OVER (PARTITION BY brand_name ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM g
