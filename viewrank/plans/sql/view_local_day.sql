WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
e AS (SELECT session_id, ts_ms, DATE '1970-01-01' + CAST(floor((ts_ms + 10800000) / 86400000.0) AS INTEGER) AS local_day, "partition" FROM typed)
SELECT session_id, ts_ms, local_day, "partition", local_day = "partition" AS same_day FROM e
