SELECT session_id, url, "timestamp", "partition", count(*) AS copies
FROM page_views GROUP BY ALL
