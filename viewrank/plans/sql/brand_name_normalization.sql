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
mapping AS (SELECT k.raw, b.canonical FROM keyed2 k JOIN best b USING (norm))
SELECT raw, canonical FROM mapping
