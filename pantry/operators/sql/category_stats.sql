-- The 20 largest main categories (NULL is a group) with mean Nutri-Score score.
WITH g AS (SELECT main_category, count(*) AS products, avg(nutriscore_score) AS avg_nutriscore_score
           FROM food_catalog GROUP BY main_category),
r AS (SELECT *, row_number() OVER (ORDER BY products DESC, main_category ASC NULLS LAST) AS rank FROM g)
SELECT rank::INT AS rank, main_category, products, avg_nutriscore_score FROM r WHERE rank <= 20
