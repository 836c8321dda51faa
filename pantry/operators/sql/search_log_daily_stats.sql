-- Searches, distinct queries and share with fewer than k matching products, per UTC day and country.
WITH d AS (SELECT code, list_distinct(list_concat(
      coalesce(regexp_extract_all(lower(product_name), '[\p{L}\p{N}]+'), []),
      coalesce(regexp_extract_all(lower(ingredients_text), '[\p{L}\p{N}]+'), []),
      coalesce(regexp_extract_all(lower(categories), '[\p{L}\p{N}]+'), []),
      coalesce(regexp_extract_all(lower(brands), '[\p{L}\p{N}]+'), []))) AS toks FROM food_catalog),
w AS (SELECT code, t AS term FROM d, unnest(toks) AS u(t)),
q AS (SELECT DISTINCT ON (query_id) * FROM search_log),
t AS (SELECT query_id, unnest(list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'))) AS term FROM q),
found AS (SELECT query_id, count(DISTINCT code) AS n FROM t JOIN w USING (term) GROUP BY query_id)
SELECT (asked_at AT TIME ZONE 'UTC')::DATE AS day,
       coalesce(trim(replace(regexp_replace(trim(lower(country)), '^en:', ''), '-', ' ')), '') AS country,
       count(*) AS searches,
       count(DISTINCT nullif(trim(regexp_replace(lower(query_text), '\s+', ' ', 'g')), '')) AS distinct_queries,
       avg((coalesce(n, 0) < k)::INT) AS short_share
FROM q LEFT JOIN found USING (query_id) GROUP BY ALL
