-- Grade labels indexed by descending frequency, ties by label.
WITH l AS (SELECT code, coalesce(nutriscore_grade, 'unknown') AS grade_label FROM food_catalog),
c AS (SELECT grade_label, count(*) AS n FROM l GROUP BY 1),
i AS (SELECT grade_label, (row_number() OVER (ORDER BY n DESC, grade_label) - 1)::INT AS grade_index,
             (count(*) OVER ())::INT AS slots FROM c)
SELECT l.code, l.grade_label, i.grade_index, i.slots FROM l JOIN i USING (grade_label)
