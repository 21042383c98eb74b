WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views)
SELECT CAST(CAST(floor((ts_ms + 10800000) / 3600000.0) AS BIGINT) % 24 AS INTEGER) AS hour,
       count(*) AS views, count(DISTINCT session_id) AS sessions
FROM typed WHERE ts_ms IS NOT NULL GROUP BY ALL
