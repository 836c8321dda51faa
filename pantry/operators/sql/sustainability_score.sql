-- Sustainability score 0-100 without origin or packaging preference.
WITH b AS (SELECT code, lower(nutriscore_grade) AS g, countries_tags,
    lower(concat_ws(' ', coalesce(categories, ''), coalesce(brands, ''), coalesce(product_name, ''))) AS t
  FROM food_catalog),
s AS (SELECT code, g, t,
    CASE g WHEN 'a' THEN 30 WHEN 'b' THEN 24 WHEN 'c' THEN 18 WHEN 'd' THEN 12 WHEN 'e' THEN 6 ELSE 0 END AS gp,
    (contains(t,'organic') OR contains(t,'bio') OR contains(t,'natural')) AS org,
    (contains(t,'eco') OR contains(t,'sustainable') OR contains(t,'green') OR contains(t,'plant-based') OR contains(t,'vegan')) AS eco,
    coalesce(len(list_filter(countries_tags, lambda x: lower(x) IN ('en:france','en:germany','en:spain','en:italy',
      'en:belgium','en:netherlands','en:portugal'))), 0) > 0 AS loc,
    (contains(t,'fresh') OR contains(t,'raw') OR contains(t,'whole') OR contains(t,'unprocessed')) AS proc,
    (contains(t,'glass') OR contains(t,'cardboard') OR contains(t,'paper')) AS pack
  FROM b),
v AS (SELECT *, gp + CASE WHEN org THEN 15 ELSE 0 END + CASE WHEN eco THEN 10 ELSE 0 END
        + CASE WHEN loc THEN 10 ELSE 0 END
        + CASE WHEN proc THEN 15 WHEN g IN ('a','b') THEN 8 ELSE 0 END
        + CASE WHEN pack THEN 5 ELSE 0 END AS sub FROM s)
SELECT code, least(sub + CASE WHEN g = 'a' AND sub > 50 THEN 5 ELSE 0 END, 100)::INT AS sustainability_score,
       org AS is_organic, loc AS is_local,
       CASE WHEN g IS NULL OR g = '' THEN 'Unknown' ELSE upper(g) END AS eco_score
FROM v
