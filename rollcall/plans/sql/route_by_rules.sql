-- Semester-report rows with the type of each rule they satisfy.
SELECT r.*, t.type
FROM semester_reports r
JOIN (VALUES ('Assessment Tasks', 'Academic'), ('Achievement Standards', 'Standards'),
             ('Work Habits', 'Work Habits')) AS t(assessment_type, type)
  ON t.assessment_type = r.assessment_type
