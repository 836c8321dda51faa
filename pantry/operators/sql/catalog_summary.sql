-- Top-20 category statistics with catalogue totals and nutrient means on every row.
WITH g AS (SELECT main_category, count(*) AS category_products, avg(nutriscore_score) AS avg_nutriscore_score
           FROM food_catalog GROUP BY main_category),
r AS (SELECT *, row_number() OVER (ORDER BY category_products DESC, main_category ASC NULLS LAST) AS rank FROM g),
t AS (SELECT count(*) AS total_products, count(DISTINCT CASE WHEN main_category <> '' THEN main_category END) AS total_categories,
             avg(energy_100g) AS avg_energy, avg(fat_100g) AS avg_fat, avg(carbohydrates_100g) AS avg_carbohydrates,
             avg(proteins_100g) AS avg_proteins, avg(salt_100g) AS avg_salt FROM food_catalog)
SELECT r.rank::INT AS rank, r.main_category, r.category_products, r.avg_nutriscore_score, t.*
FROM r, t WHERE r.rank <= 20
