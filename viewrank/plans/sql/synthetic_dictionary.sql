WITH names AS (
  SELECT DISTINCT regexp_replace(brand_name, '^\s+|\s+$', '', 'g') AS brand_name FROM brand_names),
kept AS (SELECT brand_name FROM names WHERE brand_name <> ''),
counted AS (
  SELECT brand_name,
         2 + CAST('0x' || substr(md5(concat_ws(':', '20240101', 'items', brand_name)), 1, 15) AS BIGINT) % 4 AS n
  FROM kept),
items AS (
  SELECT brand_name, substr(brand_name, 1, 4) || CAST(i AS VARCHAR) AS item_id
  FROM counted, range(1, n + 1) AS r(i))
SELECT max(brand_name) AS brand_name, item_id FROM items GROUP BY item_id
