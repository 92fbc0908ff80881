-- The student code an outcome row came with, or the only student of the school with its names and birth date.
WITH people AS (
  SELECT school_id, lower(trim(last_name, ' ')) AS last_name, lower(trim(first_name, ' ')) AS first_name,
         TRY_CAST(try_strptime(trim(date_of_birth), '%d/%m/%Y') AS DATE) AS born,
         count(DISTINCT student_code) AS n, min(student_code) AS student_code
  FROM students GROUP BY ALL)
SELECT o.aps_year, o.school_id, o.reporting_test, o.surname, o.first_name, o.date_of_birth, o.cases_id,
       CASE WHEN trim(o.cases_id) <> '' THEN o.cases_id WHEN p.n = 1 THEN p.student_code END AS student_code,
       CASE WHEN trim(o.cases_id) <> '' THEN 'given' WHEN p.n = 1 THEN 'found' WHEN p.n > 1 THEN 'ambiguous'
            ELSE 'none' END AS match
FROM national_outcomes o
LEFT JOIN people p ON p.school_id = o.school_id AND p.last_name = lower(trim(o.surname, ' '))
  AND p.first_name = lower(trim(o.first_name, ' ')) AND p.born = TRY_CAST(o.date_of_birth AS DATE)
