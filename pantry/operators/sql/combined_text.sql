-- Name, main category and ingredients joined by spaces, NULLs skipped.
SELECT code, concat_ws(' ', product_name, main_category, ingredients_text) AS combined_text FROM food_catalog
