-- Sorted distinct main categories and distinct whole country lists.
WITH c AS (SELECT DISTINCT main_category AS value FROM food_catalog WHERE main_category IS NOT NULL AND main_category <> ''),
k AS (SELECT DISTINCT array_to_string(countries_tags, ',') AS value FROM food_catalog WHERE len(countries_tags) > 0)
SELECT 'category' AS facet, row_number() OVER (ORDER BY value)::INT AS position, value FROM c
UNION ALL
SELECT 'country', row_number() OVER (ORDER BY value)::INT, value FROM k
