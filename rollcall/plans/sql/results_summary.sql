-- Mean score per (school, time, area, student) and type, exactly rounded half to even.
WITH f AS (
  SELECT *, CAST(round(result_score * 1e6) AS BIGINT) AS u FROM ({{results_fact}})
  WHERE school_id IS NOT NULL AND time IS NOT NULL AND learning_area IS NOT NULL
    AND student_code IS NOT NULL AND result_score IS NOT NULL),
a AS (
  SELECT school_id, time, learning_area, student_code, type, sum(u) AS s, count(u) * 10000 AS d
  FROM f WHERE type IN ('Academic', 'Standards', 'Work Habits') GROUP BY ALL),
r AS (
  SELECT *, (s // d + CASE WHEN 2 * (s % d) > d THEN 1
                           WHEN 2 * (s % d) = d THEN (s // d) % 2 ELSE 0 END) / 100.0 AS m
  FROM a)
SELECT school_id, time, learning_area, student_code,
       max(m) FILTER (WHERE type = 'Academic') AS academic,
       max(m) FILTER (WHERE type = 'Standards') AS standards,
       max(m) FILTER (WHERE type = 'Work Habits') AS work_habits
FROM r GROUP BY school_id, time, learning_area, student_code
