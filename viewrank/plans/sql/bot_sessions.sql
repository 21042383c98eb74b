WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
t AS (SELECT session_id, ts_ms FROM typed WHERE session_id IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT session_id, ts_ms - lag(ts_ms) OVER (PARTITION BY session_id ORDER BY ts_ms) AS gap FROM t),
per AS (SELECT session_id, count(*) AS views, count(gap) AS gaps,
               count(*) FILTER (WHERE gap < 3000) AS fast_gaps
        FROM g GROUP BY session_id),
ranked AS (SELECT session_id, gap, row_number() OVER (PARTITION BY session_id ORDER BY gap) AS rn
           FROM g WHERE gap IS NOT NULL),
bots AS (SELECT p.session_id, p.views, p.fast_gaps, r.gap AS median_gap
         FROM per p JOIN ranked r ON r.session_id = p.session_id AND r.rn = (p.gaps + 1) // 2
         WHERE p.gaps >= 100 AND p.fast_gaps * 2 >= p.gaps)
SELECT session_id, views, fast_gaps, median_gap FROM bots
