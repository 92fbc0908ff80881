-- Active students with the attendance and grades of 2024 and their latest test and writing scores.
WITH present AS (SELECT school_id, student_code, avg(rate) AS attendance_rate FROM ({{attendance_daily}})
                 WHERE year(date) = 2024 GROUP BY ALL),
grades AS (SELECT school_id, student_code, avg(academic) AS academic, avg(work_habits) AS work_habits
           FROM ({{results_summary}}) WHERE year(time) = 2024 GROUP BY ALL),
essays AS (SELECT school_id, username AS student_code, scale AS writing_scale, band AS writing_band
           FROM ({{writing_scores}})
           QUALIFY row_number() OVER (PARTITION BY school_id, username ORDER BY test_date DESC NULLS LAST) = 1)
SELECT s.school_id, s.student_code, s.year_level, s.form_group, attendance_rate, academic, work_habits,
       maths_scale_score, maths_category, reading_scale_score, reading_category, writing_scale, writing_band
FROM ({{students_dim}}) s
LEFT JOIN present USING (school_id, student_code) LEFT JOIN grades USING (school_id, student_code)
LEFT JOIN ({{latest_scores_wide}}) t ON t.school_id = s.school_id AND t.username = s.student_code
LEFT JOIN essays e ON e.school_id = s.school_id AND e.student_code = s.student_code
WHERE s.status = 'Active'
