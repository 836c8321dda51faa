-- Found lines and mean/min/max of five nutrients per basket; unknown codes ignored.
SELECT b.basket_id, count(p.code) AS found,
  avg(p.energy_100g) AS avg_energy, min(p.energy_100g) AS min_energy, max(p.energy_100g) AS max_energy,
  avg(p.fat_100g) AS avg_fat, min(p.fat_100g) AS min_fat, max(p.fat_100g) AS max_fat,
  avg(p.carbohydrates_100g) AS avg_carbohydrates, min(p.carbohydrates_100g) AS min_carbohydrates,
  max(p.carbohydrates_100g) AS max_carbohydrates,
  avg(p.proteins_100g) AS avg_proteins, min(p.proteins_100g) AS min_proteins, max(p.proteins_100g) AS max_proteins,
  avg(p.salt_100g) AS avg_salt, min(p.salt_100g) AS min_salt, max(p.salt_100g) AS max_salt
FROM basket_lines b LEFT JOIN food_catalog p ON b.code = p.code
GROUP BY b.basket_id
