-- Scores of active students, blank year levels filled from the current level.
WITH sc AS ({{sitting_scores}}),
st AS (SELECT school_id, student_code, TRY_CAST(trim(right(year_level, 2)) AS INTEGER) AS cur
       FROM students WHERE status = 'Active')
SELECT sc.sitting_id, sc.school_id, sc.username, sc.time,
       coalesce(sc.year_level, 'Year ' || CAST(st.cur - (2024 - year(sc.time)) AS VARCHAR)) AS year_level,
       sc.scale_score, sc.test, sc.category
FROM sc JOIN st ON st.school_id = sc.school_id AND st.student_code = sc.username
