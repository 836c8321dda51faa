-- Left-closed energy bands split at 100, 300 and 500 kJ.
SELECT code, CASE WHEN energy_100g IS NULL THEN NULL WHEN energy_100g < 100 THEN 0
  WHEN energy_100g < 300 THEN 1 WHEN energy_100g < 500 THEN 2 ELSE 3 END AS energy_bucket
FROM food_catalog
