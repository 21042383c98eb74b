WITH raw AS (
  SELECT brand_name AS raw FROM brand_names
  UNION ALL SELECT brand_name FROM catalog_items WHERE brand_name IS NOT NULL),
spelled AS (
  SELECT raw, count(*) AS n, nfc_normalize(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS spelling
  FROM raw GROUP BY raw),
uses AS (
  SELECT lower(spelling) AS norm, spelling, sum(n) AS uses
  FROM spelled WHERE spelling <> '' GROUP BY ALL),
best AS (
  SELECT norm, spelling AS canonical FROM uses
  QUALIFY row_number() OVER (PARTITION BY norm ORDER BY uses DESC, spelling) = 1),
mapping AS (SELECT s.raw, b.canonical FROM spelled s JOIN best b ON lower(s.spelling) = b.norm),
lines AS (
  SELECT regexp_replace(c.item_id, '^\s+|\s+$', '', 'g') AS item_id, m.canonical AS brand, count(*) AS n
  FROM catalog_items c LEFT JOIN mapping m ON m.raw = c.brand_name GROUP BY ALL),
owned AS (
  SELECT *, lower(item_id[:least(length(brand), 4)]) = lower(brand[:4])
            AND regexp_full_match(item_id[least(length(brand), 4) + 1:], '[0-9]+') AS owns
  FROM lines WHERE item_id <> ''),
master AS (
  SELECT item_id, arg_min(brand, (NOT owns, -n, brand)) FILTER (brand IS NOT NULL) AS brand_name
  FROM owned GROUP BY item_id),
texts AS (
  SELECT session_id, regexp_extract(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '^(-?[0-9]+)(\.0+)?$', 1) AS digits,
         regexp_replace(url, '^\s+|\s+$', '', 'g') AS page
  FROM page_views),
repaired AS (
  SELECT session_id,
         TRY_CAST(NULLIF(digits, '') AS BIGINT)
           * CASE WHEN regexp_full_match(digits, '[0-9]{10}') THEN 1000 ELSE 1 END AS ts_ms,
         CASE WHEN regexp_matches(page, '(?i)^https?://(m\.)?shop\.test/')
              THEN regexp_extract(page, '(?i)^https?://(m\.)?shop\.test/([^/?#]*)', 2) END AS item_id
  FROM texts),
views AS (
  SELECT session_id, ts_ms, item_id, count(*) AS lines FROM repaired
  WHERE session_id IS NOT NULL AND ts_ms IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
SELECT v.session_id, v.ts_ms, v.item_id, m.brand_name,
       CASE WHEN v.ts_ms BETWEEN -62135607600000 AND 253402289999999
            THEN CAST(DATE '1970-01-01' + CAST(floor((v.ts_ms + 10800000) / 86400000.0) AS INTEGER) AS DATE) END AS day,
       v.lines
FROM views v LEFT JOIN master m USING (item_id)
