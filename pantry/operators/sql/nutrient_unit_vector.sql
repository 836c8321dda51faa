-- Seven nutrients, NULL as the column's lower median, divided by the row's L2 norm.
WITH m AS (SELECT quantile_disc(energy_100g, 0.5) AS e, quantile_disc(proteins_100g, 0.5) AS p,
                  quantile_disc(carbohydrates_100g, 0.5) AS c, quantile_disc(fat_100g, 0.5) AS f,
                  quantile_disc(fiber_100g, 0.5) AS fi, quantile_disc(sugars_100g, 0.5) AS s,
                  quantile_disc(salt_100g, 0.5) AS sa FROM food_catalog),
v AS (SELECT code, coalesce(energy_100g, m.e) AS e, coalesce(proteins_100g, m.p) AS p,
             coalesce(carbohydrates_100g, m.c) AS c, coalesce(fat_100g, m.f) AS f, coalesce(fiber_100g, m.fi) AS fi,
             coalesce(sugars_100g, m.s) AS s, coalesce(salt_100g, m.sa) AS sa FROM food_catalog, m),
n AS (SELECT *, sqrt(e*e + p*p + c*c + f*f + fi*fi + s*s + sa*sa) AS norm FROM v)
SELECT code,
  CASE WHEN norm > 0 THEN e / norm ELSE 0.0 END AS u_energy_100g, CASE WHEN norm > 0 THEN p / norm ELSE 0.0 END AS u_proteins_100g,
  CASE WHEN norm > 0 THEN c / norm ELSE 0.0 END AS u_carbohydrates_100g, CASE WHEN norm > 0 THEN f / norm ELSE 0.0 END AS u_fat_100g,
  CASE WHEN norm > 0 THEN fi / norm ELSE 0.0 END AS u_fiber_100g, CASE WHEN norm > 0 THEN s / norm ELSE 0.0 END AS u_sugars_100g,
  CASE WHEN norm > 0 THEN sa / norm ELSE 0.0 END AS u_salt_100g
FROM n
