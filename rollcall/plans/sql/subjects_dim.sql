-- One row per subject code: name and learning area of the class row with the greatest (year, class_id).
WITH cd AS (
  SELECT c.*, y.year FROM classes c
  LEFT JOIN (SELECT school_id, source_file, CAST(round_even(avg(year(start)), 0) AS INTEGER) AS year
             FROM classes GROUP BY school_id, source_file) y
    ON y.school_id = c.school_id AND y.source_file = c.source_file
  WHERE c.subject_code IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY school_id, subject_code
                               ORDER BY year DESC NULLS LAST, class_id DESC) AS rn FROM cd)
SELECT school_id, subject_code, subject_name, faculty_name AS learning_area FROM ranked WHERE rn = 1
