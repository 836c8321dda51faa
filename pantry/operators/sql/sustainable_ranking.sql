-- Eligible products (grade a/b or organic/eco words) ranked by sustainability score; 50 rows.
WITH b AS (SELECT code, lower(nutriscore_grade) AS g, countries_tags, lower(categories) AS cats, lower(brands) AS br,
    lower(concat_ws(' ', coalesce(categories, ''), coalesce(brands, ''), coalesce(product_name, ''))) AS t
  FROM food_catalog),
e AS (SELECT * FROM b WHERE g IN ('a','b')
      OR coalesce(contains(cats,'organic') OR contains(cats,'plant-based') OR contains(cats,'eco') OR contains(cats,'bio'), false)
      OR coalesce(contains(br,'organic') OR contains(br,'eco') OR contains(br,'bio') OR contains(br,'natural'), false)),
s AS (SELECT code, g,
    CASE g WHEN 'a' THEN 30 WHEN 'b' THEN 24 WHEN 'c' THEN 18 WHEN 'd' THEN 12 WHEN 'e' THEN 6 ELSE 0 END
    + CASE WHEN contains(t,'organic') OR contains(t,'bio') OR contains(t,'natural') THEN 15 ELSE 0 END
    + CASE WHEN contains(t,'eco') OR contains(t,'sustainable') OR contains(t,'green') OR contains(t,'plant-based') OR contains(t,'vegan') THEN 10 ELSE 0 END
    + CASE WHEN coalesce(len(list_filter(countries_tags, lambda x: lower(x) IN ('en:france','en:germany','en:spain','en:italy',
        'en:belgium','en:netherlands','en:portugal'))), 0) > 0 THEN 10 ELSE 0 END
    + CASE WHEN contains(t,'fresh') OR contains(t,'raw') OR contains(t,'whole') OR contains(t,'unprocessed') THEN 15
           WHEN g IN ('a','b') THEN 8 ELSE 0 END
    + CASE WHEN contains(t,'glass') OR contains(t,'cardboard') OR contains(t,'paper') THEN 5 ELSE 0 END AS sub
  FROM e),
v AS (SELECT code, least(sub + CASE WHEN g = 'a' AND sub > 50 THEN 5 ELSE 0 END, 100)::INT AS sustainability_score FROM s),
r AS (SELECT *, row_number() OVER (ORDER BY sustainability_score DESC, code) AS rank FROM v)
SELECT rank::INT AS rank, code, sustainability_score FROM r WHERE rank <= 50
