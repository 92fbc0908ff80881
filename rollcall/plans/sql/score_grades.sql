-- Routed, standardised report rows scored on their rule's scale.
WITH routed AS ({{standardise_values}})
SELECT r.school_id, r.student_code, r.class_code, r.assessment_area, r.result, r.source_file, r.type,
       s.score
FROM routed r LEFT JOIN ({{report_scales}}) s ON s.type = r.type AND s.grade = r.result
