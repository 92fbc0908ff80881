-- Learning tasks resolved to classes: class codes directly, subject-wide tasks through enrolments.
WITH ed AS ({{enrolments_dim}}),
lt AS (SELECT *, TRY_CAST(regexp_extract(source_file, '(2[0-9]{3})', 1) AS INTEGER) AS year
       FROM learning_tasks)
SELECT school_id, student_code, task_name, code, is_subject_wide, result, year, code AS class_code,
       source_file
FROM lt WHERE is_subject_wide IS DISTINCT FROM 'True'
UNION ALL
SELECT lt.school_id, lt.student_code, lt.task_name, lt.code, lt.is_subject_wide, lt.result, lt.year,
       ed.class_code, lt.source_file
FROM lt LEFT JOIN ed ON ed.school_id = lt.school_id AND ed.student_code = lt.student_code
                    AND ed.year = lt.year AND ed.subject_code = lt.code
WHERE lt.is_subject_wide = 'True'
