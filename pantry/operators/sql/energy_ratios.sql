-- kcal factors over kJ energy; 0.0 without positive energy.
SELECT code,
  CASE WHEN energy_100g > 0 THEN 9.0 * fat_100g / energy_100g ELSE 0.0 END AS fat_energy_ratio,
  CASE WHEN energy_100g > 0 THEN 4.0 * carbohydrates_100g / energy_100g ELSE 0.0 END AS carb_energy_ratio
FROM food_catalog
