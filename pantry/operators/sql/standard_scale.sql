-- Z-scores with NULL as 0 and population deviation; a constant column gives 0.
WITH z AS (SELECT code, coalesce(energy_100g, 0) AS e, coalesce(fat_100g, 0) AS f, coalesce(carbohydrates_100g, 0) AS c,
                  coalesce(proteins_100g, 0) AS p, coalesce(salt_100g, 0) AS s, coalesce(nutriscore_score, 0) AS n
           FROM food_catalog),
m AS (SELECT avg(e) AS me, stddev_pop(e) AS se, avg(f) AS mf, stddev_pop(f) AS sf, avg(c) AS mc, stddev_pop(c) AS sc,
             avg(p) AS mp, stddev_pop(p) AS sp, avg(s) AS ms, stddev_pop(s) AS ss, avg(n) AS mn, stddev_pop(n) AS sn FROM z)
SELECT code,
  CASE WHEN se > 0 THEN (e - me) / se ELSE 0.0 END AS z_energy_100g, CASE WHEN sf > 0 THEN (f - mf) / sf ELSE 0.0 END AS z_fat_100g,
  CASE WHEN sc > 0 THEN (c - mc) / sc ELSE 0.0 END AS z_carbohydrates_100g, CASE WHEN sp > 0 THEN (p - mp) / sp ELSE 0.0 END AS z_proteins_100g,
  CASE WHEN ss > 0 THEN (s - ms) / ss ELSE 0.0 END AS z_salt_100g, CASE WHEN sn > 0 THEN (n - mn) / sn ELSE 0.0 END AS z_nutriscore_score
FROM z, m
