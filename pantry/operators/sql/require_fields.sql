-- Products with a name and ingredients; a NULL grade reads 'unknown'.
SELECT code, coalesce(nutriscore_grade, 'unknown') AS nutriscore_grade
FROM food_catalog
WHERE product_name IS NOT NULL AND ingredients_text IS NOT NULL
