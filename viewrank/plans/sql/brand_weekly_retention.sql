WITH views AS (
  SELECT DISTINCT c.brand_name, v.session_id,
         TRY_CAST(NULLIF(regexp_extract(v."timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms
  FROM page_views v JOIN catalog_items c ON c.item_id = substr(v.url, 19, 100)
  WHERE v.session_id IS NOT NULL AND c.brand_name IS NOT NULL),
weeks AS (
  SELECT DISTINCT brand_name, session_id,
         CAST(date_trunc('week', DATE '1970-01-01' + CAST((ts_ms + 10800000) // 86400000 AS INTEGER)) AS DATE) AS week
  FROM views WHERE ts_ms >= 1704056400000 AND ts_ms < 1706734800000),
cohorts AS (SELECT brand_name, session_id, min(week) AS cohort_week FROM weeks GROUP BY ALL),
sizes AS (SELECT brand_name, cohort_week, count(*) AS cohort_sessions FROM cohorts GROUP BY ALL),
grid AS (
  SELECT *, CAST(unnest(range(0, date_diff('day', cohort_week, DATE '2024-01-29') // 7 + 1)) AS INTEGER) AS weeks_later
  FROM sizes),
returns AS (
  SELECT brand_name, cohort_week, date_diff('day', cohort_week, week) // 7 AS weeks_later, count(*) AS returned
  FROM weeks JOIN cohorts USING (brand_name, session_id) GROUP BY ALL)
SELECT brand_name, cohort_week, weeks_later, cohort_sessions, coalesce(returned, 0) AS returned,
       coalesce(returned, 0) / cohort_sessions AS retention
FROM grid LEFT JOIN returns USING (brand_name, cohort_week, weeks_later)
