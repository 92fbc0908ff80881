-- Class tags of enrolments over 30 days in the chosen groups.
SELECT DISTINCT school_id, student_code AS username,
       class_code || ' ' || coalesce(teacher_code, '') || ' ' || CAST(year(start) AS VARCHAR) AS tag
FROM enrolments
WHERE academic_group IN ('2024 Academic', '2023 Academic')
  AND finish > start + INTERVAL 30 DAY
  AND regexp_full_match(class_code, '1?[0-9](MAT|ENG|EAL)[A-H]')
