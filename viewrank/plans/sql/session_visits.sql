WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
t AS (SELECT session_id, ts_ms FROM typed WHERE ts_ms IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 1800000
                     THEN 1 ELSE 0 END AS st
      FROM t WINDOW w AS (PARTITION BY session_id ORDER BY ts_ms)),
v AS (SELECT *, sum(st) OVER (PARTITION BY session_id ORDER BY ts_ms) AS vid FROM g),
per_visit AS (SELECT session_id, vid, count(*) AS n, min(ts_ms) AS a, max(ts_ms) AS b
              FROM v GROUP BY session_id, vid)
SELECT session_id, count(*) AS visits, CAST(sum(n) AS BIGINT) AS views, min(a) AS first_ts,
       max(b) AS last_ts, max(b - a) AS longest_visit_ms
FROM per_visit GROUP BY session_id
