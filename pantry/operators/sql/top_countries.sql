-- The ten country lists with most products graded exactly a or b.
WITH g AS (SELECT array_to_string(countries_tags, ',') AS countries, count(*) AS products FROM food_catalog
           WHERE nutriscore_grade IN ('a', 'b') AND countries_tags IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY products DESC, countries) AS rank FROM g)
SELECT rank::INT AS rank, countries, products FROM r WHERE rank <= 10
