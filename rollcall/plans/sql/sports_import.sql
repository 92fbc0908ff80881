-- Active students in the sports-carnival layout with house colours.
SELECT student_code, array_to_string(list_transform(range(1, length(first_name) + 1), lambda i: CASE WHEN regexp_matches(substr(first_name, i, 1), '\p{L}') THEN CASE WHEN i = 1 OR NOT regexp_matches(substr(first_name, i - 1, 1), '\p{L}') THEN upper(substr(first_name, i, 1)) ELSE lower(substr(first_name, i, 1)) END ELSE substr(first_name, i, 1) END), '') AS first_name, array_to_string(list_transform(range(1, length(last_name) + 1), lambda i: CASE WHEN regexp_matches(substr(last_name, i, 1), '\p{L}') THEN CASE WHEN i = 1 OR NOT regexp_matches(substr(last_name, i - 1, 1), '\p{L}') THEN upper(substr(last_name, i, 1)) ELSE lower(substr(last_name, i, 1)) END ELSE substr(last_name, i, 1) END), '') AS last_name,
       substr(gender, 1, 1) AS gender, substr(year_level, 6) AS year_level,
       CASE house WHEN 'Banksia' THEN 'Red' WHEN 'Wattle' THEN 'Yellow' WHEN 'Grevillea' THEN 'Green'
                  WHEN 'Acacia' THEN 'Blue' END AS house,
       TRY_CAST(try_strptime(trim(date_of_birth), '%d/%m/%Y') AS DATE) AS date_of_birth, form_group
FROM students WHERE status = 'Active'
