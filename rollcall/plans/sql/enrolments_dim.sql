-- Deduplicated enrolments: one year per file, subject of the greatest class id, latest finish wins
-- (ties go to the latest start, then the greatest file, teacher and academic group).
WITH cd AS (
  SELECT c.*, y.year FROM classes c
  LEFT JOIN (SELECT school_id, source_file, CAST(round_even(avg(year(start)), 0) AS INTEGER) AS year
             FROM classes GROUP BY school_id, source_file) y
    ON y.school_id = c.school_id AND y.source_file = c.source_file),
subj AS (
  SELECT school_id, year, class_code, subject_code, faculty_name AS learning_area FROM (
    SELECT *, row_number() OVER (PARTITION BY school_id, year, class_code ORDER BY class_id DESC) rn
    FROM cd) WHERE rn = 1),
ey AS (SELECT school_id, source_file,
              CAST(round_even(avg((year(start) + year(finish)) / 2.0), 0) AS INTEGER) AS year
       FROM enrolments GROUP BY school_id, source_file),
e AS (
  SELECT e.*, ey.year, s.subject_code, s.learning_area,
         row_number() OVER (PARTITION BY e.school_id, e.student_code, e.class_code, ey.year
                            ORDER BY e.finish DESC NULLS LAST, e.start DESC NULLS LAST,
                                     e.source_file DESC, e.teacher_code DESC NULLS LAST,
                                     e.academic_group DESC NULLS LAST) AS rn
  FROM enrolments e
  LEFT JOIN ey ON ey.school_id = e.school_id AND ey.source_file = e.source_file
  LEFT JOIN subj s ON s.school_id = e.school_id AND s.year = ey.year AND s.class_code = e.class_code)
SELECT school_id, student_code, class_code, year, subject_code, learning_area, start, finish,
       teacher_code, academic_group
FROM e WHERE rn = 1
