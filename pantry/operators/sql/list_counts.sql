-- Comma-separated piece counts of the filtered ingredients and the main category.
SELECT code,
  len(string_split(regexp_replace(lower(ingredients_text), '[^a-zA-Z\s,]', '', 'g'), ','))::INT AS ingredient_count,
  len(string_split(main_category, ','))::INT AS category_count
FROM food_catalog
