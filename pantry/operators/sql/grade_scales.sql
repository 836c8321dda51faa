-- Health score, sort rank and display band of the lower-cased grade.
WITH g AS (SELECT code, lower(nutriscore_grade) AS g FROM food_catalog)
SELECT code,
  CASE g WHEN 'a' THEN 5 WHEN 'b' THEN 4 WHEN 'c' THEN 3 WHEN 'd' THEN 2 WHEN 'e' THEN 1 ELSE 0 END AS health_score,
  CASE g WHEN 'a' THEN 0 WHEN 'b' THEN 1 WHEN 'c' THEN 2 WHEN 'd' THEN 3 WHEN 'e' THEN 4 ELSE 5 END AS grade_rank,
  CASE WHEN g IN ('a','b') THEN 'success' WHEN g IN ('c','d') THEN 'warning' WHEN g = 'e' THEN 'danger'
       ELSE 'secondary' END AS grade_band
FROM g
