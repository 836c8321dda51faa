-- Lowest-energy, highest-energy and highest-protein distinct product per basket.
WITH p AS (SELECT DISTINCT b.basket_id, c.code, coalesce(c.energy_100g, 0) AS e, coalesce(c.proteins_100g, 0) AS pr
           FROM basket_lines b JOIN food_catalog c ON b.code = c.code)
SELECT basket_id, arg_min(code, (e, code)) AS lowest_energy_code,
       arg_min(code, (-e, code)) AS highest_energy_code, arg_min(code, (-pr, code)) AS highest_protein_code
FROM p GROUP BY basket_id
