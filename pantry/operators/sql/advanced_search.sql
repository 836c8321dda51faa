-- First 20 codes passing every given part: text, country, minimum grade, allergen exclusions.
WITH r AS (SELECT DISTINCT ON (query_id) query_id,
    CASE WHEN trim(query_text) <> '' THEN lower(trim(query_text)) END AS t,
    CASE WHEN trim(country) <> '' THEN replace(lower(trim(country)), '-', ' ') END AS c,
    CASE WHEN lower(min_grade) IN ('a','b','c','d','e') THEN lower(min_grade) END AS m,
    list_distinct(list_filter(list_transform(coalesce(exclude_allergens, []), lambda x: lower(trim(x))), lambda x: x <> '')) AS al
  FROM search_log),
j AS (SELECT r.query_id, p.code FROM r CROSS JOIN food_catalog p
  WHERE (r.t IS NULL OR coalesce(contains(lower(p.product_name), r.t), false)
         OR coalesce(contains(lower(p.categories), r.t), false)
         OR coalesce(contains(lower(p.ingredients_text), r.t), false))
    AND (r.c IS NULL OR coalesce(len(list_filter(p.countries_tags, lambda x: contains(replace(lower(x), '-', ' '), r.c))), 0) > 0)
    AND (r.m IS NULL OR lower(p.nutriscore_grade) IN ('a','b','c','d','e') AND lower(p.nutriscore_grade) <= r.m)
    AND (p.allergens IS NULL OR len(list_filter(r.al, lambda x: contains(lower(p.allergens), x))) = 0)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY code) AS rank FROM j)
SELECT query_id, rank::INT AS rank, code FROM ranked WHERE rank <= 20
