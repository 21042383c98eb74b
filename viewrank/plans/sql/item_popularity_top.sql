WITH k AS (SELECT substr(url, 19, 100) AS item_key, count(*) AS views
           FROM page_views WHERE url IS NOT NULL GROUP BY 1),
top AS (SELECT item_key, views, CAST(row_number() OVER (ORDER BY views DESC, item_key ASC) AS INTEGER) AS "rank"
        FROM k QUALIFY "rank" <= 100),
b AS (SELECT item_id, list_sort(list_distinct(list(brand_name) FILTER (WHERE brand_name IS NOT NULL))) AS brands
      FROM catalog_items GROUP BY item_id)
SELECT top.item_key, top.views, coalesce(b.brands, CAST([] AS VARCHAR[])) AS brands, top."rank"
FROM top LEFT JOIN b ON b.item_id = top.item_key
