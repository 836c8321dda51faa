-- Products mentioning tomato, basil or cheese, with the number of terms found.
WITH m AS (SELECT code, len(list_filter(['tomato','basil','cheese'],
                  lambda t: coalesce(contains(lower(ingredients_text), t), false)))::INT AS matched
           FROM food_catalog)
SELECT code, matched FROM m WHERE matched > 0
