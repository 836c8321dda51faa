-- The 50 most frequent whole brand strings.
WITH g AS (SELECT brands AS brand, count(*) AS products FROM food_catalog
           WHERE brands IS NOT NULL AND brands <> '' GROUP BY brands),
r AS (SELECT *, row_number() OVER (ORDER BY products DESC, brand) AS rank FROM g)
SELECT rank::INT AS rank, brand, products FROM r WHERE rank <= 50
