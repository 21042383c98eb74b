WITH k AS (SELECT "partition", substr(url, 19, 100) AS item_key FROM page_views),
m AS (SELECT "partition", EXISTS (SELECT 1 FROM catalog_items c WHERE c.item_id = k.item_key) AS matched FROM k)
SELECT CAST("partition" AS DATE) AS "partition", count(*) AS views,
       count(*) FILTER (WHERE matched) AS matched,
       CAST(count(*) FILTER (WHERE matched) AS DOUBLE) / count(*) AS coverage
FROM m GROUP BY 1
