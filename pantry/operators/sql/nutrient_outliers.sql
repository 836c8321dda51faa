WITH v AS (
  SELECT code, CASE WHEN NOT isnan(energy_100g) THEN energy_100g END AS energy,
         CASE WHEN NOT isnan(sugars_100g) THEN sugars_100g END AS sugars,
         CASE WHEN NOT isnan(carbohydrates_100g) THEN carbohydrates_100g END AS carbohydrates,
         CASE WHEN NOT isnan(salt_100g) THEN salt_100g END AS salt,
         CASE WHEN NOT isnan(sodium_100g) THEN 2.5::DOUBLE * sodium_100g END AS from_sodium
  FROM food_catalog)
SELECT code, 'energy_too_high' AS reason, energy AS value FROM v WHERE energy > 3800
UNION ALL
SELECT code, 'sugars_above_carbohydrates', sugars FROM v WHERE sugars > carbohydrates
UNION ALL
SELECT code, 'salt_sodium_mismatch', salt FROM v
WHERE abs(salt - from_sodium) > 0.1::DOUBLE * greatest(abs(salt), abs(from_sodium))
