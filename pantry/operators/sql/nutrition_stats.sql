-- Product count and mean nutrients over non-NULL values.
SELECT count(*) AS products, avg(energy_100g) AS avg_energy, avg(fat_100g) AS avg_fat,
       avg(carbohydrates_100g) AS avg_carbohydrates, avg(proteins_100g) AS avg_proteins, avg(salt_100g) AS avg_salt
FROM food_catalog
