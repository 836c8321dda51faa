-- Lower-cased texts and the normalised grade.
SELECT code, lower(product_name) AS product_name, lower(categories) AS categories,
       lower(ingredients_text) AS ingredients_text,
       CASE WHEN nutriscore_grade IS NULL OR nutriscore_grade = '' THEN 'unknown'
            ELSE lower(nutriscore_grade) END AS nutriscore_grade
FROM food_catalog
