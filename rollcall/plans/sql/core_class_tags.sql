-- Form, English and Maths class of each active student in the current year.
WITH e AS (SELECT *, CASE WHEN regexp_matches(class_code, '^1?[0-9]MAT') THEN 'maths'
                          WHEN regexp_matches(class_code, '^1?[0-9](ENG|EAL)') THEN 'english' END AS subj
           FROM ({{enrolments_dim}}) WHERE year = 2024),
p AS (SELECT school_id, student_code, subj, class_code,
             row_number() OVER (PARTITION BY school_id, student_code, subj
                                ORDER BY start DESC NULLS LAST, class_code DESC) AS rn
      FROM e WHERE subj IS NOT NULL),
w AS (SELECT school_id, student_code AS username,
             max(class_code) FILTER (WHERE subj = 'english') AS english,
             max(class_code) FILTER (WHERE subj = 'maths') AS maths
      FROM p WHERE rn = 1 GROUP BY ALL),
s AS (SELECT school_id, student_code AS username, form_group FROM students WHERE status = 'Active')
SELECT s.school_id, s.username, s.form_group, w.english, w.maths,
       s.form_group || ',' || w.english || ',' || w.maths AS core_tag
FROM s JOIN w ON w.school_id = s.school_id AND w.username = s.username
