-- Allergen patterns found in a product's ingredients but not in its declaration.
WITH a(allergen) AS (VALUES ('gluten'),('milk'),('egg'),('nut'),('peanut'),('soy'),('fish'),('shellfish'),
  ('sesame'),('sulfite'),('mustard'),('celery'),('lupin'))
SELECT p.code, a.allergen, p.allergens AS declared
FROM food_catalog p JOIN a ON contains(lower(p.ingredients_text), a.allergen)
WHERE p.allergens IS NULL OR NOT contains(lower(p.allergens), a.allergen)
