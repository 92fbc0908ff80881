-- Routed report rows with 'Needs Improvement' written as 'Below Standard'.
SELECT r.student_code, r.school_id, r.class_code, r.assessment_type, r.assessment_area,
       CASE WHEN r.result = 'Needs Improvement' THEN 'Below Standard' ELSE r.result END AS result,
       r.source_file, t.type
FROM semester_reports r
JOIN (VALUES ('Assessment Tasks', 'Academic'), ('Achievement Standards', 'Standards'),
             ('Work Habits', 'Work Habits')) AS t(assessment_type, type)
  ON t.assessment_type = r.assessment_type
