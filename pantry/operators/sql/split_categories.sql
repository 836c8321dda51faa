-- Categories split on ',', trimmed, empty pieces removed.
SELECT code,
       CASE WHEN categories IS NULL THEN NULL ELSE
         list_filter(list_transform(string_split(categories, ','), lambda p: trim(p)),
                     lambda p: p <> '') END AS categories_list
FROM food_catalog
