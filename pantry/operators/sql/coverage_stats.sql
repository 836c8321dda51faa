-- Size, distinct categories, ten largest categories and completeness summary.
WITH c AS (SELECT main_category, 100.0 * ((product_name IS NOT NULL AND product_name <> '')::INT
         + (brands IS NOT NULL AND brands <> '')::INT
         + (main_category IS NOT NULL AND main_category <> '')::INT
         + (ingredients_text IS NOT NULL AND ingredients_text <> '')::INT
         + (nutriscore_grade IS NOT NULL AND nutriscore_grade <> '')::INT
         + (energy_100g IS NOT NULL)::INT + (proteins_100g IS NOT NULL)::INT
         + (concat_ws(' ', product_name, main_category, ingredients_text) <> '')::INT) / 8 AS completeness
  FROM food_catalog),
top AS (SELECT list(main_category ORDER BY n DESC, main_category) AS top_categories FROM (
          SELECT main_category, count(*) AS n FROM c WHERE main_category IS NOT NULL GROUP BY 1
          ORDER BY n DESC, main_category LIMIT 10))
SELECT count(*) AS products, count(DISTINCT main_category) AS categories, any_value(top.top_categories) AS top_categories,
       avg(completeness) AS completeness_mean, median(completeness) AS completeness_median,
       min(completeness) AS completeness_min, max(completeness) AS completeness_max
FROM c, top
