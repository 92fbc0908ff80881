-- Semester-report grades, dated by file name, scored and given class details.
WITH sg AS ({{score_grades}}),
rp AS ({{reporting_periods}}),
cd AS ({{classes_dim}})
SELECT sg.school_id, rp.period AS time, cd.faculty_name AS learning_area, cd.subject_name AS subject,
       sg.class_code, cd.teacher, sg.student_code, sg.assessment_area AS result_name,
       sg.result AS result_grade, sg.score AS result_score, sg.type
FROM sg
JOIN rp ON rp.school_id = sg.school_id AND rp.source_file = sg.source_file AND NOT rp.rejected
LEFT JOIN cd ON cd.school_id = sg.school_id AND cd.class_code = sg.class_code
            AND cd.year = year(rp.period)
