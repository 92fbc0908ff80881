-- The CSV export read back holds exactly the results fact rows under native headings.
SELECT school_id, time AS "Time", learning_area AS "LearningArea", subject AS "SubjectName",
       class_code AS "ClassCode", teacher AS "TeacherCode", student_code AS "StudentCode",
       result_name AS "ResultName", result_grade AS "ResultGrade", result_score AS "ResultScore",
       type AS "Type"
FROM ({{results_fact}})
