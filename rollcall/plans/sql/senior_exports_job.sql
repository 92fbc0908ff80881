-- First line per study, student and year with a numeric score, and each unit's top scores.
WITH lines AS (
  SELECT school_id, CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS year,
         trim(left(unit_name, length(unit_name) - 1), ' ') AS unit_name, student_number, unit_code, class_code,
         teacher_code, line_no, CASE WHEN regexp_full_match(study_score, '[0-9]+(\.[0-9]+)?')
                                     THEN CAST(study_score AS DOUBLE) END AS study_score
  FROM senior_results),
first AS (
  SELECT * FROM lines
  QUALIFY row_number() OVER (
    PARTITION BY school_id, year, unit_name, student_number
    ORDER BY line_no, unit_code DESC NULLS LAST, class_code DESC NULLS LAST, teacher_code DESC NULLS LAST,
             study_score DESC NULLS LAST) = 1)
SELECT school_id, year, unit_name, student_number, unit_code, class_code, teacher_code, study_score,
       coalesce(study_score = max(study_score) OVER (PARTITION BY school_id, year, unit_code), false) AS is_subject_dux
FROM first
