WITH typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN catalog_items c ON c.item_id = t.item_id),
dwell AS (
  SELECT *, CASE WHEN lead(1) OVER w IS NULL THEN CASE WHEN ts_ms IS NOT NULL THEN 0 END
                 ELSE lead(ts_ms) OVER w - ts_ms END AS dwell
  FROM views
  WINDOW w AS (PARTITION BY session_id
               ORDER BY ts_ms ASC NULLS FIRST, url ASC NULLS FIRST, brand_name ASC NULLS FIRST)),
c AS (SELECT session_id, brand_name, row_number() OVER (PARTITION BY session_id
             ORDER BY count(*) DESC, brand_name ASC NULLS LAST) AS "rank"
      FROM views GROUP BY session_id, brand_name QUALIFY "rank" <= 5),
t AS (SELECT session_id, brand_name, row_number() OVER (PARTITION BY session_id
             ORDER BY sum(dwell) DESC NULLS LAST, brand_name ASC NULLS LAST) AS "rank"
      FROM dwell GROUP BY session_id, brand_name QUALIFY "rank" <= 5),
s AS (SELECT session_id FROM c UNION SELECT session_id FROM t),
tops AS (SELECT s.session_id,
                (SELECT brand_name FROM c WHERE c.session_id IS NOT DISTINCT FROM s.session_id AND c."rank" = 1) AS top_by_count,
                (SELECT brand_name FROM t WHERE t.session_id IS NOT DISTINCT FROM s.session_id AND t."rank" = 1) AS top_by_time,
                (SELECT count(*) FROM c JOIN t ON c.session_id IS NOT DISTINCT FROM t.session_id
                       AND c.brand_name IS NOT DISTINCT FROM t.brand_name
                 WHERE c.session_id IS NOT DISTINCT FROM s.session_id) AS shared
         FROM s)
SELECT session_id, top_by_count, top_by_time, top_by_count IS NOT DISTINCT FROM top_by_time AS same_top,
       CAST(shared AS INTEGER) AS shared
FROM tops
