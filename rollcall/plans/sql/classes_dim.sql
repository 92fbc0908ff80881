-- Typed classes with one academic year per export file (half-even mean of start years).
SELECT c.class_id, c.school_id, c.class_code, c.name, c.faculty_name, c.subject_code,
       c.subject_name, c.year_level_short, c.manager_code AS teacher, c.start, c.finish,
       y.year, c.source_file
FROM classes c
LEFT JOIN (SELECT school_id, source_file, CAST(round_even(avg(year(start)), 0) AS INTEGER) AS year
           FROM classes GROUP BY school_id, source_file) y
  ON y.school_id = c.school_id AND y.source_file = c.source_file
