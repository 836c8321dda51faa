-- Ranks of each basket's distinct products on nine nutrients (NULL as 0).
WITH p AS (SELECT DISTINCT b.basket_id, c.* FROM basket_lines b JOIN food_catalog c ON b.code = c.code),
u AS (
  SELECT basket_id, code, 'energy_100g' AS nutrient, coalesce(energy_100g, 0) AS value, 1 AS dir FROM p UNION ALL
  SELECT basket_id, code, 'fat_100g', coalesce(fat_100g, 0), 1 FROM p UNION ALL
  SELECT basket_id, code, 'saturated_fat_100g', coalesce(saturated_fat_100g, 0), 1 FROM p UNION ALL
  SELECT basket_id, code, 'sugars_100g', coalesce(sugars_100g, 0), 1 FROM p UNION ALL
  SELECT basket_id, code, 'salt_100g', coalesce(salt_100g, 0), 1 FROM p UNION ALL
  SELECT basket_id, code, 'carbohydrates_100g', coalesce(carbohydrates_100g, 0), -1 FROM p UNION ALL
  SELECT basket_id, code, 'fiber_100g', coalesce(fiber_100g, 0), -1 FROM p UNION ALL
  SELECT basket_id, code, 'proteins_100g', coalesce(proteins_100g, 0), -1 FROM p UNION ALL
  SELECT basket_id, code, 'sodium_100g', coalesce(sodium_100g, 0), -1 FROM p)
SELECT basket_id, nutrient, row_number() OVER (PARTITION BY basket_id, nutrient ORDER BY dir * value, code)::INT AS rank,
       code, value
FROM u
