-- Best grades first among products whose categories contain the term; top 5.
WITH r AS (SELECT DISTINCT ON (query_id) query_id, lower(trim(query_text)) AS term,
             CASE WHEN lower(min_grade) IN ('a','b','c','d','e') THEN lower(min_grade) END AS m
           FROM search_log WHERE trim(query_text) <> ''),
s AS (SELECT r.query_id, p.code,
        CASE lower(p.nutriscore_grade) WHEN 'a' THEN 0 WHEN 'b' THEN 1 WHEN 'c' THEN 2 WHEN 'd' THEN 3
          WHEN 'e' THEN 4 ELSE 5 END AS grade_rank, r.m
      FROM r CROSS JOIN food_catalog p WHERE contains(lower(p.categories), r.term)),
f AS (SELECT * FROM s WHERE m IS NULL OR grade_rank <= (CASE m WHEN 'a' THEN 0 WHEN 'b' THEN 1 WHEN 'c' THEN 2 WHEN 'd' THEN 3 ELSE 4 END)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade_rank, code) AS rank FROM f)
SELECT query_id, rank::INT AS rank, code, grade_rank::INT AS grade_rank FROM ranked WHERE rank <= 5
