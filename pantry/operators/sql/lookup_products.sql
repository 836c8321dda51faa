-- Exact code match, else equality after stripping leading zeros (smallest stored code).
WITH num AS (SELECT ltrim(code, '0') AS n, min(code) AS numeric_code FROM food_catalog GROUP BY 1),
r AS (SELECT a.request_id, a.code, e.code AS exact_code, num.numeric_code
      FROM anchor_requests a LEFT JOIN food_catalog e ON a.code = e.code
      LEFT JOIN num ON ltrim(a.code, '0') = num.n)
SELECT r.request_id, r.code, coalesce(r.exact_code, r.numeric_code) AS matched_code,
       CASE WHEN r.exact_code IS NOT NULL THEN 'exact' WHEN r.numeric_code IS NOT NULL THEN 'numeric' END AS match_type,
       p.product_name, p.nutriscore_grade
FROM r LEFT JOIN food_catalog p ON p.code = coalesce(r.exact_code, r.numeric_code)
