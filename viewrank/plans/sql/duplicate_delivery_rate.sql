WITH d AS (SELECT session_id, url, "timestamp", "partition", count(*) AS copies
           FROM page_views GROUP BY ALL)
SELECT CAST("partition" AS DATE) AS "partition", CAST(sum(copies) AS BIGINT) AS "rows",
       count(*) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM d GROUP BY 1
