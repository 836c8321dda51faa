-- Products graded a or b.
SELECT code FROM food_catalog WHERE lower(nutriscore_grade) IN ('a', 'b')
