WITH k AS (SELECT session_id, substr(url, 19, 100) AS item_key FROM page_views)
SELECT item_key, count(*) AS views, count(DISTINCT session_id) AS sessions
FROM k WHERE NOT EXISTS (SELECT 1 FROM catalog_items c WHERE c.item_id = k.item_key)
GROUP BY item_key
