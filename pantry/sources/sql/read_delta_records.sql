-- Data lines split on tab into the 28 export columns; empty fields NULL.
WITH d AS (SELECT file_name, line_no, string_split(line, chr(9)) AS f FROM delta_lines WHERE line_no <> 1 AND line <> '')
SELECT file_name, line_no,
  nullif(f[1], '') AS code, nullif(f[2], '') AS product_name, nullif(f[3], '') AS image_url, nullif(f[4], '') AS ingredients_text,
  nullif(f[5], '') AS categories, nullif(f[6], '') AS brands, nullif(f[7], '') AS labels_tags, nullif(f[8], '') AS main_category,
  nullif(f[9], '') AS countries_tags, nullif(f[10], '') AS origins, nullif(f[11], '') AS manufacturing_places,
  nullif(f[12], '') AS nutriscore_score, nullif(f[13], '') AS nutriscore_grade, nullif(f[14], '') AS energy_100g,
  nullif(f[15], '') AS fat_100g, nullif(f[16], '') AS saturated_fat_100g, nullif(f[17], '') AS carbohydrates_100g,
  nullif(f[18], '') AS sugars_100g, nullif(f[19], '') AS proteins_100g, nullif(f[20], '') AS salt_100g,
  nullif(f[21], '') AS fiber_100g, nullif(f[22], '') AS sodium_100g, nullif(f[23], '') AS packaging,
  nullif(f[24], '') AS additives_tags, nullif(f[25], '') AS allergens, nullif(f[26], '') AS ecoscore_grade,
  nullif(f[27], '') AS nova_group, nullif(f[28], '') AS last_modified_t
FROM d
