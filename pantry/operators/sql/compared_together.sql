WITH held AS (SELECT DISTINCT basket_id, code FROM basket_lines WHERE code IN (SELECT code FROM food_catalog)),
uses AS (SELECT code, count(*) AS n FROM held GROUP BY code),
pairs AS (SELECT a.code, b.code AS other_code, count(*) AS baskets
          FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.code <> b.code GROUP BY ALL),
scored AS (SELECT p.*, baskets / (u.n + o.n - baskets) AS score
           FROM pairs p JOIN uses u ON p.code = u.code JOIN uses o ON p.other_code = o.code)
SELECT code, row_number() OVER (PARTITION BY code ORDER BY score DESC, other_code) AS rank,
       other_code, baskets, score
FROM scored QUALIFY rank <= 10
