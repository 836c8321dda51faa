-- Light products within inclusive nutrient limits; a NULL nutrient fails.
SELECT code FROM food_catalog
WHERE energy_100g <= 1000 AND sugars_100g <= 10 AND fat_100g <= 10 AND salt_100g <= 1 AND proteins_100g >= 5
