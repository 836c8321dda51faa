-- Products and share per stored grade; NULL and '' count as 'unknown'.
WITH g AS (SELECT CASE WHEN nutriscore_grade IS NULL OR nutriscore_grade = '' THEN 'unknown'
                       ELSE nutriscore_grade END AS grade FROM food_catalog)
SELECT grade, count(*) AS products, round(100.0 * count(*) / (SELECT count(*) FROM food_catalog), 2) AS pct
FROM g GROUP BY grade
