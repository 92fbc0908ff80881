-- Runs of absences with no attendance of the same student between them.
WITH d AS MATERIALIZED ({{attendance_daily}}),
a AS (
  SELECT x.school_id, x.student_code, x.date,
         (SELECT max(y.date) FROM d y WHERE y.school_id = x.school_id AND y.student_code = x.student_code
                                        AND y.rate > 0 AND y.date < x.date) AS attended
  FROM d x WHERE x.rate = 0),
s AS (
  SELECT school_id, student_code, attended, min(date) AS first_day, max(date) AS last_day, count(*) AS days_absent
  FROM a GROUP BY ALL)
SELECT s.school_id, s.student_code, s.first_day, s.last_day, s.days_absent, count(DISTINCT k.date) AS school_days
FROM s JOIN d k ON k.school_id = s.school_id AND k.date BETWEEN s.first_day AND s.last_day
GROUP BY s.school_id, s.student_code, s.first_day, s.last_day, s.days_absent
