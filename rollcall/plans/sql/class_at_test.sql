-- Classes with an enrolment that covers the local day of each completed sitting.
WITH kept AS (
  SELECT * FROM test_sittings
  QUALIFY row_number() OVER (PARTITION BY sitting_id ORDER BY updated DESC NULLS LAST) = 1),
taken AS (
  SELECT k.sitting_id, k.school_id, k.username, coalesce(t.family, k.test_name) AS test, k.scale_score,
         CAST(timezone('Australia/Melbourne', timezone('UTC', k.completed)) AS DATE) AS test_date
  FROM kept k LEFT JOIN test_catalog t ON t.test_id = k.test_id
  WHERE k.completed IS NOT NULL)
SELECT DISTINCT s.sitting_id, c.class_id, s.school_id, s.username, s.test, s.test_date, s.scale_score, c.class_code,
       c.name AS class_name, c.faculty_name, c.manager_code AS teacher
FROM taken s
JOIN enrolments e ON e.school_id = s.school_id AND e.student_code = s.username
 AND s.test_date >= CAST(e.start AS DATE) AND (e.finish IS NULL OR s.test_date <= CAST(e.finish AS DATE))
JOIN classes c ON c.school_id = e.school_id AND c.class_id = e.class_id
