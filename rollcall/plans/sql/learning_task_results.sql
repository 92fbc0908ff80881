-- Learning-task grades of the two semester-end cycles in the results layout.
WITH ed AS ({{enrolments_dim}}),
cd AS ({{classes_dim}}),
lt AS (SELECT *, TRY_CAST(regexp_extract(source_file, '(2[0-9]{3})', 1) AS INTEGER) AS year
       FROM learning_tasks
       WHERE component_type = 'Academic Achievement' AND is_included_in_report = 'True'
         AND report_cycle_name IN ('Semester 1 End of Semester', 'Semester 2 End of Semester')),
tc AS (
  SELECT lt.*, lt.code AS class_code FROM lt WHERE is_subject_wide IS DISTINCT FROM 'True'
  UNION ALL
  SELECT lt.*, ed.class_code
  FROM lt LEFT JOIN ed ON ed.school_id = lt.school_id AND ed.student_code = lt.student_code
                      AND ed.year = lt.year AND ed.subject_code = lt.code
  WHERE lt.is_subject_wide = 'True'),
g AS (SELECT tc.*, CASE WHEN result = 'Needs Improvement' THEN 'Below Standard' ELSE result END AS grade
      FROM tc)
SELECT g.school_id,
       CASE WHEN g.report_cycle_name = 'Semester 1 End of Semester' THEN make_date(g.year, 6, 30)
            ELSE make_date(g.year, 12, 31) END AS time,
       cd.faculty_name AS learning_area, cd.subject_name AS subject, g.class_code, cd.teacher,
       g.student_code, g.task_name AS result_name, g.grade AS result_grade,
       s.score AS result_score, 'Academic' AS type
FROM g
LEFT JOIN ({{report_scales}}) s ON s.type = 'Academic' AND s.grade = g.grade
     AND s.grade NOT IN ('Not Shown', 'Did Not Complete', 'Modified Assessment')
LEFT JOIN cd ON cd.school_id = g.school_id AND cd.class_code = g.class_code AND cd.year = g.year
