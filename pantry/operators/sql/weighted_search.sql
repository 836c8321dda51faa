-- Whole-query substring score per product (name 10, brands 5, categories 3, ingredients 1).
WITH r AS (SELECT DISTINCT ON (query_id) query_id, lower(query_text) AS q, k
           FROM search_log WHERE query_text IS NOT NULL),
s AS (SELECT r.query_id, r.k, p.code, lower(p.nutriscore_grade) AS g,
        (CASE WHEN contains(lower(p.product_name), r.q) THEN 10 ELSE 0 END
       + CASE WHEN contains(lower(p.brands), r.q) THEN 5 ELSE 0 END
       + CASE WHEN contains(lower(p.categories), r.q) THEN 3 ELSE 0 END
       + CASE WHEN contains(lower(p.ingredients_text), r.q) THEN 1 ELSE 0 END)::INT AS score
      FROM r CROSS JOIN food_catalog p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, g DESC NULLS LAST, code) AS rank
           FROM s WHERE score > 0)
SELECT query_id, rank::INT AS rank, code, score FROM ranked WHERE rank <= k
