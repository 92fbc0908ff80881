-- Distinct grades of routed report rows that are not on their rule's scale.
WITH routed AS ({{standardise_values}})
SELECT DISTINCT r.school_id, r.type, r.result
FROM routed r
WHERE r.result IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({{report_scales}}) s WHERE s.type = r.type AND s.grade = r.result)
