-- Products per completeness score (eight fields).
WITH c AS (SELECT 100.0 * ((product_name IS NOT NULL AND product_name <> '')::INT
         + (brands IS NOT NULL AND brands <> '')::INT
         + (main_category IS NOT NULL AND main_category <> '')::INT
         + (ingredients_text IS NOT NULL AND ingredients_text <> '')::INT
         + (nutriscore_grade IS NOT NULL AND nutriscore_grade <> '')::INT
         + (energy_100g IS NOT NULL)::INT + (proteins_100g IS NOT NULL)::INT
         + (concat_ws(' ', product_name, main_category, ingredients_text) <> '')::INT) / 8 AS completeness
  FROM food_catalog)
SELECT completeness, count(*) AS products FROM c GROUP BY completeness
