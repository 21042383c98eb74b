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
  FROM lines WHERE item_id <> '')
SELECT item_id,
       arg_min(brand, (NOT owns, -n, brand)) FILTER (brand IS NOT NULL) AS brand_name,
       count(brand) AS candidates, CAST(sum(n) AS BIGINT) AS export_lines
FROM owned GROUP BY item_id
