-- First 50 codes sold in each request's country.
WITH r AS (SELECT DISTINCT query_id, replace(lower(trim(country)), '-', ' ') AS c FROM search_log
           WHERE trim(country) <> ''),
m AS (SELECT r.query_id, p.code FROM r CROSS JOIN food_catalog p
      WHERE coalesce(len(list_filter(p.countries_tags, lambda t: contains(replace(lower(t), '-', ' '), r.c))), 0) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY code) AS rank FROM m)
SELECT query_id, rank::INT AS rank, code FROM ranked WHERE rank <= 50
