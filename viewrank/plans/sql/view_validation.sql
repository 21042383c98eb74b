SELECT session_id, url, "timestamp", "partition",
       TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
       CASE WHEN session_id IS NULL THEN 'no_session'
            WHEN NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') IS NULL
                 OR TRY_CAST(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1) AS BIGINT) IS NULL THEN 'bad_timestamp'
            WHEN url IS NULL OR NOT starts_with(url, 'https://shop.test/') THEN 'bad_url' END AS reason
FROM page_views
