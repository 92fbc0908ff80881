-- Distinct tags per school sorted by code point.
WITH t AS (
  SELECT school_id, tag FROM ({{enrolment_tags}})
  UNION SELECT school_id, tag FROM ({{retained_tags}})
  UNION SELECT school_id, tag FROM ({{retest_tags}}))
SELECT school_id, string_agg(tag, ',' ORDER BY tag COLLATE "binary") AS vocabulary
FROM t GROUP BY school_id
