-- Data lines without exactly 28 tab-separated fields.
WITH d AS (SELECT file_name, line_no, line, len(string_split(line, chr(9)))::INT AS field_count
           FROM delta_lines WHERE line_no <> 1)
SELECT file_name, line_no, line, field_count,
       CASE WHEN line = '' THEN 'empty' WHEN field_count < 28 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM d WHERE field_count <> 28
