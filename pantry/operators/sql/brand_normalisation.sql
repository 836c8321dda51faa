WITH pieces AS (
  SELECT code, list_filter(list_transform(string_split(brands, ','),
           lambda b: lower(trim(regexp_replace(b, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')))), lambda b: b <> '') AS found
  FROM food_catalog),
named AS (SELECT code, found[1] AS brand FROM pieces)
SELECT code, brand, CASE WHEN brand IS NOT NULL THEN count(*) OVER (PARTITION BY brand) END AS product_count
FROM named
