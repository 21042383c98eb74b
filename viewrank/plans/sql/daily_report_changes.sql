WITH daily AS (
  SELECT v.session_id, v."partition" AS run_date, c.brand_name, count(*) AS n
  FROM page_views v LEFT JOIN catalog_items c ON c.item_id = substr(v.url, 19, 100) GROUP BY ALL),
runs AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS run
  FROM (SELECT DISTINCT "partition" AS run_date FROM page_views)),
reports AS (
  SELECT r.run, d.session_id, d.brand_name,
         row_number() OVER (PARTITION BY r.run, d.session_id ORDER BY sum(d.n) DESC, d.brand_name NULLS LAST) AS place
  FROM runs r JOIN daily d ON d.run_date <= r.run_date
  GROUP BY r.run, d.session_id, d.brand_name QUALIFY place <= 5),
places AS (
  SELECT run, session_id, brand_name, NULL AS old_rank, place AS new_rank FROM reports
  UNION ALL
  SELECT run + 1, session_id, brand_name, place, NULL FROM reports)
SELECT r.run_date, p.session_id, p.brand_name,
       CAST(max(old_rank) AS INTEGER) AS old_rank, CAST(max(new_rank) AS INTEGER) AS new_rank
FROM places p JOIN runs r USING (run)
GROUP BY ALL HAVING max(old_rank) IS DISTINCT FROM max(new_rank)
