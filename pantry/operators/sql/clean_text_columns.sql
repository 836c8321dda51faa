-- Content text, the alphanumeric ingredient form and the letters-only forms.
WITH c AS (SELECT code, ingredients_text,
                  concat_ws(' ', product_name, main_category, ingredients_text) AS content_text
           FROM food_catalog)
SELECT code, content_text,
  trim(regexp_replace(regexp_replace(lower(coalesce(ingredients_text, '')), '[^a-z0-9\s]', ' ', 'g'),
                      '\s+', ' ', 'g')) AS ingredients_clean,
  regexp_replace(lower(ingredients_text), '[^a-zA-Z\s,]', '', 'g') AS ingredients_filtered,
  regexp_replace(lower(content_text), '[^a-zA-Z\s,]', '', 'g') AS content_filtered
FROM c
