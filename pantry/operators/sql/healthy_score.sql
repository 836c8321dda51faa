-- Mean of fat, sugar, salt and protein points; wellness at 7.
WITH s AS (SELECT code,
  (CASE WHEN fat_100g <= 3 THEN 10 WHEN fat_100g <= 10 THEN 7 WHEN fat_100g <= 20 THEN 4 WHEN fat_100g IS NOT NULL THEN 1 END
 + CASE WHEN sugars_100g <= 5 THEN 10 WHEN sugars_100g <= 15 THEN 7 WHEN sugars_100g <= 30 THEN 4 WHEN sugars_100g IS NOT NULL THEN 1 END
 + CASE WHEN salt_100g <= 0.3 THEN 10 WHEN salt_100g <= 1 THEN 7 WHEN salt_100g <= 2 THEN 4 WHEN salt_100g IS NOT NULL THEN 1 END
 + CASE WHEN proteins_100g >= 20 THEN 10 WHEN proteins_100g >= 10 THEN 7 WHEN proteins_100g >= 5 THEN 4 WHEN proteins_100g IS NOT NULL THEN 1 END
  ) / 4.0 AS healthy_score FROM food_catalog)
SELECT code, healthy_score, healthy_score >= 7.0 AS wellness FROM s
