-- Eco and non-eco keyword hits over products that state packaging.
WITH p AS (SELECT lower(packaging) AS p FROM food_catalog WHERE packaging IS NOT NULL AND packaging <> ''),
h AS (SELECT contains(p,'recycled')::INT + contains(p,'recyclable')::INT + contains(p,'cardboard')::INT
           + contains(p,'paper')::INT + contains(p,'glass')::INT AS eco,
             contains(p,'plastic')::INT + contains(p,'polystyrene')::INT + contains(p,'pvc')::INT AS non FROM p)
SELECT coalesce(sum(eco), 0)::BIGINT AS eco_hits, coalesce(sum(non), 0)::BIGINT AS non_eco_hits,
       count(*) AS packaged_products,
       CASE WHEN count(*) > 0 THEN 100.0 * sum(eco) / count(*) ELSE 0.0 END AS eco_pct,
       count(*) FILTER (WHERE eco > 0) AS eco_products, count(*) FILTER (WHERE non > 0) AS non_eco_products
FROM h
