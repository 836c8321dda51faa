-- Most complete products whose main category contains the term; top 10.
WITH r AS (SELECT DISTINCT ON (query_id) query_id, lower(trim(query_text)) AS term
           FROM search_log WHERE trim(query_text) <> ''),
p AS (SELECT code, main_category, 100.0 * ((product_name IS NOT NULL AND product_name <> '')::INT
         + (brands IS NOT NULL AND brands <> '')::INT
         + (main_category IS NOT NULL AND main_category <> '')::INT
         + (ingredients_text IS NOT NULL AND ingredients_text <> '')::INT
         + (nutriscore_grade IS NOT NULL AND nutriscore_grade <> '')::INT
         + (energy_100g IS NOT NULL)::INT + (proteins_100g IS NOT NULL)::INT
         + (concat_ws(' ', product_name, main_category, ingredients_text) <> '')::INT) / 8 AS completeness
      FROM food_catalog),
s AS (SELECT r.query_id, p.code, p.completeness FROM r CROSS JOIN p WHERE contains(lower(p.main_category), r.term)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY completeness DESC, code) AS rank FROM s)
SELECT query_id, rank::INT AS rank, code, completeness FROM ranked WHERE rank <= 10
