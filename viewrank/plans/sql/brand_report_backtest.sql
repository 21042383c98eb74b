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
  WHERE session_id IS NOT NULL AND ts_ms IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
clean AS (
  SELECT v.session_id, v.ts_ms, v.item_id, m.brand_name,
         CASE WHEN v.ts_ms BETWEEN -62135607600000 AND 253402289999999
              THEN CAST(DATE '1970-01-01' + CAST(floor((v.ts_ms + 10800000) / 86400000.0) AS INTEGER) AS DATE) END AS day,
         v.lines
  FROM views v LEFT JOIN master m USING (item_id)),
typed AS (
  SELECT session_id, url, substr(url, 19, 100) AS item_id,
         TRY_CAST(NULLIF(regexp_extract("timestamp", '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS ts_ms,
         TRY_CAST("partition" AS DATE) AS "partition"
  FROM page_views),
t AS (SELECT session_id, ts_ms FROM typed WHERE session_id IS NOT NULL AND ts_ms IS NOT NULL),
g AS (SELECT session_id, ts_ms - lag(ts_ms) OVER (PARTITION BY session_id ORDER BY ts_ms) AS gap FROM t),
per AS (SELECT session_id, count(*) AS views, count(gap) AS gaps,
               count(*) FILTER (WHERE gap < 3000) AS fast_gaps
        FROM g GROUP BY session_id),
ranked AS (SELECT session_id, gap, row_number() OVER (PARTITION BY session_id ORDER BY gap) AS rn
           FROM g WHERE gap IS NOT NULL),
bots AS (SELECT p.session_id, p.views, p.fast_gaps, r.gap AS median_gap
         FROM per p JOIN ranked r ON r.session_id = p.session_id AND r.rn = (p.gaps + 1) // 2
         WHERE p.gaps >= 100 AND p.fast_gaps * 2 >= p.gaps),
people AS (SELECT * FROM clean WHERE session_id NOT IN (SELECT session_id FROM bots)),
month AS (SELECT * FROM people WHERE day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'),
cutoffs AS (SELECT unnest([DATE '2024-01-08', DATE '2024-01-15', DATE '2024-01-22']) AS cutoff),
kinds AS (SELECT unnest(['byCount', 'byTime', 'byTimeZero']) AS kind),
earlier AS (
  SELECT c.cutoff, m.*, lead(ts_ms) OVER (PARTITION BY c.cutoff, session_id
           ORDER BY ts_ms, item_id, brand_name NULLS FIRST) AS next_ms
  FROM cutoffs c JOIN month m ON m.day < c.cutoff),
scores AS (
  SELECT cutoff, kind, session_id, brand_name,
         sum(CASE kind WHEN 'byCount' THEN 1
             WHEN 'byTime' THEN coalesce(next_ms, epoch(cutoff)::BIGINT - 10800) - ts_ms
             ELSE coalesce(next_ms - ts_ms, 0) END) AS score
  FROM earlier CROSS JOIN kinds GROUP BY ALL),
tops AS (
  SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY cutoff, kind, session_id
    ORDER BY score DESC, brand_name NULLS LAST) <= 5),
judged AS (
  SELECT c.cutoff, m.session_id, m.brand_name
  FROM cutoffs c JOIN month m ON m.day BETWEEN c.cutoff AND c.cutoff + 6
  WHERE m.brand_name IS NOT NULL AND (c.cutoff, m.session_id) IN (SELECT (cutoff, session_id) FROM earlier))
SELECT c.cutoff, k.kind, count(DISTINCT j.session_id) AS sessions, count(j.session_id) AS views,
       count(t.session_id) AS hits, count(t.session_id) / nullif(count(j.session_id), 0) AS hit_rate
FROM cutoffs c CROSS JOIN kinds k
LEFT JOIN judged j ON j.cutoff = c.cutoff
LEFT JOIN tops t ON t.cutoff = c.cutoff AND t.kind = k.kind AND t.session_id = j.session_id AND t.brand_name = j.brand_name
GROUP BY ALL
