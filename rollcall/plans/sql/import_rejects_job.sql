-- Report files without a year, form ids listed again and repeated test attempts.
SELECT 'no year' AS reason, coalesce(CAST(r.school_id AS VARCHAR), '') || '/' || coalesce(r.source_file, '') AS item,
       r.school_id, count(*) AS row_count
FROM semester_reports r JOIN ({{reporting_periods}}) p
  ON p.school_id IS NOT DISTINCT FROM r.school_id AND p.source_file IS NOT DISTINCT FROM r.source_file
WHERE p.rejected GROUP BY ALL
UNION ALL
SELECT 'repeated form', CAST(form_id AS VARCHAR), NULL, count(*) - 1
FROM (SELECT f.form_id AS form_id FROM (SELECT unnest(forms) AS f FROM test_catalog))
WHERE form_id IS NOT NULL GROUP BY form_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated attempt', payload_id || '/' || student_id || '/' || domain, min(school_id), count(*)
FROM (SELECT payload_id, school_id, coalesce(a.student.student_id, '') AS student_id,
             CASE upper(a.domain.domain_name)
               WHEN 'READING' THEN 'reading' WHEN 'WRITING' THEN 'writing' WHEN 'SPELLING' THEN 'spelling'
               WHEN 'NUMERACY' THEN 'numeracy' WHEN 'GRAMMAR AND PUNCTUATION' THEN 'grammar_punctuation'
               WHEN 'GRAMMAR & PUNCTUATION' THEN 'grammar_punctuation' END AS domain
      FROM (SELECT payload_id, school_id, unnest(attempts) AS a FROM national_payloads))
WHERE domain IS NOT NULL GROUP BY payload_id, student_id, domain HAVING count(*) > 1
