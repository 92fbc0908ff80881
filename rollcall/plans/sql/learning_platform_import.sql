-- One learning-platform row per active student, class prefix and teacher.
WITH s AS (SELECT school_id, student_code, first_name, last_name FROM ({{students_dim}}) WHERE status = 'Active'),
ce AS (SELECT school_id, student_code, regexp_extract(class_code, '^([0-9]{1,2}[A-Z]{3})', 1) AS class_name, teacher
       FROM ({{class_enrolments}}) WHERE year(start) = 2024)
SELECT DISTINCT s.school_id, s.student_code, s.student_code || '@students.example.invalid' AS email,
       s.first_name, s.last_name, ce.class_name, ce.teacher
FROM s JOIN ce ON ce.school_id = s.school_id AND ce.student_code = s.student_code
WHERE ce.class_name <> ''
