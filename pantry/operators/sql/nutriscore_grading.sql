-- Nutri-Score points (thresholds strictly exceeded, NULL as 0) and the letter grade.
WITH p AS (SELECT code,
  len(list_filter([335,670,1005,1340,1675,2010,2345,2680,3015,3350], lambda t: coalesce(energy_100g, 0) > t))
  + len(list_filter([4.5,9,13.5,18,22.5,27,31,36,40,45], lambda t: coalesce(sugars_100g, 0) > t))
  + len(list_filter([1,2,3,4,5,6,7,8,9,10], lambda t: coalesce(saturated_fat_100g, 0) > t))
  + len(list_filter([90,180,270,360,450,540,630,720,810,900], lambda t: coalesce(sodium_100g, 0) * 1000 > t)) AS n,
  len(list_filter([0.9,1.9,2.8,3.7,4.7], lambda t: coalesce(fiber_100g, 0) > t)) AS fib,
  len(list_filter([1.6,3.2,4.8,6.4,8.0], lambda t: coalesce(proteins_100g, 0) > t)) AS pro
  FROM food_catalog),
q AS (SELECT code, greatest(n - fib - CASE WHEN n >= 11 THEN 0 ELSE pro END, 0)::INT AS points FROM p)
SELECT code, points, CASE WHEN points <= -1 THEN 'a' WHEN points <= 2 THEN 'b' WHEN points <= 10 THEN 'c'
  WHEN points <= 18 THEN 'd' ELSE 'e' END AS computed_grade FROM q
