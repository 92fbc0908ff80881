-- Tags per student joined with ', ' in source order, sorted within a source.
WITH t AS (
  SELECT school_id, username, tag, 0 AS src FROM ({{enrolment_tags}})
  UNION ALL SELECT school_id, username, tag, 1 FROM ({{retained_tags}})
  UNION ALL SELECT school_id, username, tag, CASE WHEN tag = 'Maths adaptive' THEN 2 ELSE 3 END
            FROM ({{retest_tags}}))
SELECT school_id, username, string_agg(tag, ', ' ORDER BY src, tag) AS tags
FROM t GROUP BY school_id, username
