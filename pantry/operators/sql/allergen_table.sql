-- One row per product and allergen pattern found in its lower-cased ingredients.
WITH a(allergen, pattern) AS (VALUES ('gluten','gluten'),('milk','milk'),('egg','egg'),('nut','nut'),
  ('peanut','peanut'),('soy','soy'),('fish','fish'),('shellfish','shellfish'),('sesame','sesame'),
  ('sulfite','sulfite'),('mustard','mustard'),('celery','celery'),('lupin','lupin'))
SELECT p.code, a.allergen FROM food_catalog p JOIN a ON contains(lower(p.ingredients_text), a.pattern)
