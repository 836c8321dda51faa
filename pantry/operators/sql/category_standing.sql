WITH v AS (
  UNPIVOT (SELECT code, main_category, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g,
                  sugars_100g, proteins_100g, salt_100g, fiber_100g, sodium_100g
           FROM food_catalog WHERE main_category IS NOT NULL)
  ON COLUMNS(* EXCLUDE (code, main_category)) INTO NAME nutrient VALUE value)
SELECT code, nutrient, value, count(*) OVER g AS category_products,
       (rank() OVER (PARTITION BY main_category, nutrient ORDER BY value) - 1) / count(*) OVER g AS share_below
FROM v WHERE NOT isnan(value)
WINDOW g AS (PARTITION BY main_category, nutrient)
