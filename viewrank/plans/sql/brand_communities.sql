WITH RECURSIVE typed AS (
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
nodes AS (SELECT DISTINCT brand_name AS node FROM sb),
edges AS (SELECT brand_a AS a, brand_b AS b FROM pairs WHERE sessions >= 100
          UNION ALL SELECT brand_b, brand_a FROM pairs WHERE sessions >= 100),
reach(src, dst) AS (SELECT node, node FROM nodes
                    UNION SELECT r.src, e.b FROM reach r JOIN edges e ON e.a = r.dst)
SELECT src AS brand_name, min(dst) AS component, count(DISTINCT dst) AS size
FROM reach GROUP BY src
