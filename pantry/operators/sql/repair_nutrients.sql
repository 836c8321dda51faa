-- Lenient numbers: keep digits and dots, parse, 0.0 when missing or invalid.
SELECT code,
  coalesce(try_cast(regexp_replace(nutriscore_score, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS nutriscore_score,
  coalesce(try_cast(regexp_replace(energy_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS energy_100g,
  coalesce(try_cast(regexp_replace(fat_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS fat_100g,
  coalesce(try_cast(regexp_replace(saturated_fat_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS saturated_fat_100g,
  coalesce(try_cast(regexp_replace(carbohydrates_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS carbohydrates_100g,
  coalesce(try_cast(regexp_replace(sugars_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS sugars_100g,
  coalesce(try_cast(regexp_replace(proteins_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS proteins_100g,
  coalesce(try_cast(regexp_replace(salt_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS salt_100g,
  coalesce(try_cast(regexp_replace(fiber_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS fiber_100g,
  coalesce(try_cast(regexp_replace(sodium_100g, '[^0-9.]', '', 'g') AS DOUBLE), 0.0) AS sodium_100g
FROM food_dump
