-- Products sold in a target market (countries joined by ',', hyphen read as space).
WITH c AS (
  SELECT code, replace(lower(array_to_string(countries_tags, ',')), '-', ' ') AS t
  FROM food_catalog)
SELECT code FROM c
WHERE contains(t, 'morocco') OR contains(t, 'egypt') OR contains(t, 'spain')
   OR contains(t, 'france') OR contains(t, 'united states')
