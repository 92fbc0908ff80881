-- Active and former students, names title-cased, birth date and year level typed.
SELECT student_code, school_id, array_to_string(list_transform(range(1, length(first_name) + 1), lambda i: CASE WHEN regexp_matches(substr(first_name, i, 1), '\p{L}') THEN CASE WHEN i = 1 OR NOT regexp_matches(substr(first_name, i - 1, 1), '\p{L}') THEN upper(substr(first_name, i, 1)) ELSE lower(substr(first_name, i, 1)) END ELSE substr(first_name, i, 1) END), '') AS first_name,
       array_to_string(list_transform(range(1, length(preferred_name) + 1), lambda i: CASE WHEN regexp_matches(substr(preferred_name, i, 1), '\p{L}') THEN CASE WHEN i = 1 OR NOT regexp_matches(substr(preferred_name, i - 1, 1), '\p{L}') THEN upper(substr(preferred_name, i, 1)) ELSE lower(substr(preferred_name, i, 1)) END ELSE substr(preferred_name, i, 1) END), '') AS preferred_name, array_to_string(list_transform(range(1, length(last_name) + 1), lambda i: CASE WHEN regexp_matches(substr(last_name, i, 1), '\p{L}') THEN CASE WHEN i = 1 OR NOT regexp_matches(substr(last_name, i - 1, 1), '\p{L}') THEN upper(substr(last_name, i, 1)) ELSE lower(substr(last_name, i, 1)) END ELSE substr(last_name, i, 1) END), '') AS last_name, gender,
       TRY_CAST(trim(right(year_level, 2)) AS INTEGER) AS year_level, form_group, status,
       TRY_CAST(try_strptime(trim(date_of_birth), '%d/%m/%Y') AS DATE) AS date_of_birth, house
FROM students WHERE status IN ('Active', 'Left')
