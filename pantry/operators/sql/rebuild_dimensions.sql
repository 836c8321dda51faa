-- Category dimension (non-blank main categories) and the 1000 largest brand strings.
SELECT 'category' AS dimension, main_category AS name, count(*) AS product_count FROM food_catalog
WHERE main_category IS NOT NULL AND trim(main_category) <> '' GROUP BY main_category
UNION ALL
SELECT 'brand', name, product_count FROM (
  SELECT brands AS name, count(*) AS product_count FROM food_catalog
  WHERE brands IS NOT NULL AND trim(brands) <> '' GROUP BY brands
  ORDER BY product_count DESC, name LIMIT 1000)
