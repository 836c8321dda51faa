-- Allergen flags as 1.0 / 0.0 over the letters-only ingredient text.
WITH f AS (SELECT code, regexp_replace(lower(ingredients_text), '[^a-zA-Z\s,]', '', 'g') AS t FROM food_catalog)
SELECT code,
  CASE WHEN contains(t, 'gluten') THEN 1.0 ELSE 0.0 END AS f_gluten, CASE WHEN contains(t, 'milk') THEN 1.0 ELSE 0.0 END AS f_milk,
  CASE WHEN contains(t, 'eggs') THEN 1.0 ELSE 0.0 END AS f_eggs, CASE WHEN contains(t, 'nuts') THEN 1.0 ELSE 0.0 END AS f_nuts,
  CASE WHEN contains(t, 'peanuts') THEN 1.0 ELSE 0.0 END AS f_peanuts, CASE WHEN contains(t, 'soy') THEN 1.0 ELSE 0.0 END AS f_soy,
  CASE WHEN contains(t, 'fish') THEN 1.0 ELSE 0.0 END AS f_fish, CASE WHEN contains(t, 'shellfish') THEN 1.0 ELSE 0.0 END AS f_shellfish,
  CASE WHEN contains(t, 'sesame') THEN 1.0 ELSE 0.0 END AS f_sesame
FROM f
