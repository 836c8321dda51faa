-- Products with a country tag containing 'france' (hyphen read as space).
SELECT code FROM food_catalog
WHERE len(list_filter(countries_tags, lambda t: contains(replace(lower(t), '-', ' '), 'france'))) > 0
