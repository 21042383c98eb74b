SELECT item_id, list_sort(list_distinct(list(brand_name) FILTER (WHERE brand_name IS NOT NULL))) AS brands,
       count(*) AS "rows"
FROM catalog_items GROUP BY item_id
HAVING count(DISTINCT brand_name) >= 2
