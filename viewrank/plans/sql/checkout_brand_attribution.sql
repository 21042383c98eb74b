WITH lines AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS t
  FROM (SELECT DISTINCT * FROM page_views) WHERE session_id IS NOT NULL),
starts AS (
  SELECT *, row_number() OVER () AS line,
         CASE WHEN t - lag(t) OVER (PARTITION BY session_id ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS start
  FROM lines WHERE t IS NOT NULL),
visits AS (
  SELECT *, sum(start) OVER (PARTITION BY session_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM starts),
looks AS (
  SELECT v.*, c.brand_name FROM visits v JOIN catalog_items c ON c.item_id = substr(v.url, 19, 100)
  WHERE c.brand_name IS NOT NULL),
credited AS (
  SELECT k.line, k.session_id, arg_max(l.brand_name, (l.t, l.url, l.brand_name)) AS brand_name
  FROM visits k LEFT JOIN looks l
    ON l.session_id = k.session_id AND l.visit = k.visit AND l.t <= k.t AND l.line <> k.line
  WHERE k.url = 'https://shop.test/checkout' GROUP BY ALL)
SELECT brand_name, count(*) AS checkouts, count(DISTINCT session_id) AS sessions FROM credited GROUP BY brand_name
