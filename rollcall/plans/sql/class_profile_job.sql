-- Classes of 2024 with the attendance, results and latest test scores of their students.
WITH members AS (
  SELECT e.school_id, e.class_id, count(*) AS students, avg(attendance_rate) AS attendance_rate,
         avg(maths_scale_score) AS maths_scale_score, avg(reading_scale_score) AS reading_scale_score,
         count(*) FILTER (WHERE maths_category IN ('Low', 'Very low')
                             OR reading_category IN ('Low', 'Very low')) AS needs_support
  FROM (SELECT DISTINCT school_id, class_id, student_code FROM enrolments) e
  JOIN ({{student_profile_job}}) p USING (school_id, student_code) GROUP BY ALL),
grades AS (SELECT school_id, class_code, avg(result_score) AS academic FROM ({{results_fact}})
           WHERE type = 'Academic' AND year(time) = 2024 GROUP BY ALL)
SELECT c.class_id, c.school_id, c.class_code, c.subject_name, c.faculty_name, c.teacher,
       coalesce(students, 0) AS students, attendance_rate, academic, maths_scale_score, reading_scale_score,
       coalesce(needs_support, 0) AS needs_support
FROM ({{classes_dim}}) c
LEFT JOIN members m ON m.school_id = c.school_id AND m.class_id = c.class_id
LEFT JOIN grades g ON g.school_id = c.school_id AND g.class_code = c.class_code
WHERE c.year = 2024
