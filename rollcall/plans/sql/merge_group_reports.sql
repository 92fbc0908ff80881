-- The first line of each sitting among the downloads of maths and reading group reports.
SELECT source_file AS path, line_no AS row, school_id, split_part(report_name, ' ', 1) AS test,
       regexp_extract(report_name, 'Test ([0-9]+) - Group Report$', 1) AS number, family_name, given_name, username, gender,
       try_strptime(completed, '%d-%m-%Y %H:%M:%S') AS completed, year_level_at_test, CAST(score AS DOUBLE) AS score, scale,
       stanine
FROM group_reports
WHERE report_name LIKE 'Maths 4th Series Maths Test % - Group Report' OR report_name LIKE 'Reading 5th Series Reading Test % - Group Report'
QUALIFY row_number() OVER (PARTITION BY school_id, report_name, username, completed ORDER BY source_file, line_no) = 1
