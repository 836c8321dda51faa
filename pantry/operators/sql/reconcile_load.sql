-- Source rows with a code, stored rows, stored share and stored nutrient means.
WITH s AS (SELECT count(*) AS n FROM food_dump WHERE code IS NOT NULL AND trim(code) <> ''),
t AS (SELECT count(*) AS n, avg(energy_100g) AS e, avg(fat_100g) AS f, avg(carbohydrates_100g) AS c,
             avg(proteins_100g) AS p, avg(salt_100g) AS sa FROM food_catalog)
SELECT s.n AS source_rows, t.n AS target_rows,
       CASE WHEN s.n > 0 THEN 100.0 * t.n / s.n ELSE 0.0 END AS success_rate,
       t.e AS avg_energy, t.f AS avg_fat, t.c AS avg_carbohydrates, t.p AS avg_proteins, t.sa AS avg_salt
FROM s, t
