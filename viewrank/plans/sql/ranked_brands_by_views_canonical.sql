WITH raw AS (
  SELECT brand_name AS raw FROM brand_names
  UNION ALL SELECT brand_name FROM catalog_items WHERE brand_name IS NOT NULL),
counted AS (SELECT raw, count(*) AS n FROM raw GROUP BY raw),
keyed AS (
  SELECT raw, n, nfc_normalize(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS spelling
  FROM counted),
keyed2 AS (SELECT raw, n, spelling, lower(spelling) AS norm FROM keyed WHERE spelling <> ''),
uses AS (SELECT norm, spelling, sum(n) AS uses FROM keyed2 GROUP BY norm, spelling),
best AS (SELECT norm, spelling AS canonical FROM uses
         QUALIFY row_number() OVER (PARTITION BY norm ORDER BY uses DESC, spelling) = 1),
mapping AS (SELECT k.raw, b.canonical FROM keyed2 k JOIN best b USING (norm)),
canon AS (SELECT DISTINCT m.canonical AS brand_name, c.item_id
          FROM catalog_items c LEFT JOIN mapping m ON m.raw = c.brand_name),
typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
views AS (
  SELECT t.*, c.brand_name
  FROM typed t LEFT JOIN canon c ON c.item_id = t.item_id)
SELECT session_id, brand_name, count(*) AS "count",
       CAST(row_number() OVER (PARTITION BY session_id
            ORDER BY count(*) DESC NULLS LAST, brand_name ASC NULLS LAST) AS INTEGER) AS "rank"
FROM views GROUP BY session_id, brand_name QUALIFY "rank" <= 5
