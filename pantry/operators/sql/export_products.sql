-- Manifest of a full Parquet export: every row and all 29 columns.
SELECT count(*) AS rows, 29 AS columns, 'parquet' AS format FROM food_catalog
