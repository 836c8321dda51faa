-- Nine 0/1 substring flags over the letters-only ingredient text.
WITH f AS (SELECT code, regexp_replace(lower(ingredients_text), '[^a-zA-Z\s,]', '', 'g') AS t FROM food_catalog)
SELECT code,
  coalesce(contains(t, 'gluten')::INT, 0) AS contains_gluten, coalesce(contains(t, 'milk')::INT, 0) AS contains_milk,
  coalesce(contains(t, 'eggs')::INT, 0) AS contains_eggs, coalesce(contains(t, 'nuts')::INT, 0) AS contains_nuts,
  coalesce(contains(t, 'peanuts')::INT, 0) AS contains_peanuts, coalesce(contains(t, 'soy')::INT, 0) AS contains_soy,
  coalesce(contains(t, 'fish')::INT, 0) AS contains_fish, coalesce(contains(t, 'shellfish')::INT, 0) AS contains_shellfish,
  coalesce(contains(t, 'sesame')::INT, 0) AS contains_sesame
FROM f
