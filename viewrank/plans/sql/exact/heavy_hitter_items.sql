WITH k AS (SELECT substr(url, 19, 100) AS item_key, count(*) AS views
           FROM page_views WHERE url IS NOT NULL GROUP BY 1)
SELECT item_key, CAST(views AS DOUBLE) AS views_est FROM k
WHERE views >= 0.01 * (SELECT sum(views) FROM k)
