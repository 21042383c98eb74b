WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
e AS (SELECT "partition", ts_ms, DATE '1970-01-01' + CAST(floor((ts_ms + 10800000) / 86400000.0) AS INTEGER) AS event_day FROM typed)
SELECT "partition", count(*) AS views, count(*) FILTER (WHERE ts_ms IS NULL) AS no_time,
       count(*) FILTER (WHERE event_day < "partition") AS late,
       count(*) FILTER (WHERE event_day > "partition") AS early,
       CAST(max("partition" - event_day) FILTER (WHERE event_day < "partition") AS INTEGER) AS max_days_late
FROM e GROUP BY "partition"
