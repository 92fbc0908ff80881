-- Row counts of the published school tables with the columns each is clustered by.
SELECT 'students' AS table_name, 'status,student_code,year_level,gender' AS clustered_by, count(*) AS row_count
FROM ({{students_dim}})
UNION ALL SELECT 'current_enrolments', 'class_code,student_code', count(*)
FROM enrolments WHERE academic_group = '2024 Academic'
UNION ALL SELECT 'results', 'student_code,type,learning_area,time', count(*) FROM ({{results_fact}})
UNION ALL SELECT 'national_outcomes', 'aps_year,reporting_test,cases_id', count(*) FROM ({{outcomes_combined}})
UNION ALL SELECT 'general_tests', 'student_number,year', count(*)
FROM (SELECT school_id, general_test.student_number AS n, regexp_extract(source_file, '([0-9]{4})', 1) AS y
      FROM senior_exports WHERE general_test IS NOT NULL) g
JOIN (SELECT school_id, details.student_number AS n, regexp_extract(source_file, '([0-9]{4})', 1) AS y
      FROM senior_exports WHERE details IS NOT NULL) d USING (school_id, n, y)
UNION ALL SELECT 'test_scores', 'test,username,time,year_level', count(*) FROM ({{backfill_year_level}})
UNION ALL SELECT 'latest_test_scores', 'username', count(*) FROM ({{latest_scores_wide}})
UNION ALL SELECT 'writing_scores', 'flag,username,effective_level,test_date', count(*) FROM ({{writing_scores}})
UNION ALL SELECT 'writing_criteria', 'criterion,username,date', count(*) FROM ({{writing_criteria}})
