-- Payload attempts pivoted to one row per student with a scaled score per domain.
WITH a AS (SELECT payload_id, school_id, foreword, unnest(attempts) AS a FROM national_payloads),
r AS (SELECT payload_id, school_id, TRY_CAST(right(foreword, 4) AS INTEGER) AS aps_year,
             a.student.student_id AS student_id, a.student.test_level AS test_level,
             a.student.first_name AS first_name, a.student.last_name AS surname,
             replace(upper(a.domain.domain_name), ' AND ', ' & ') AS heading, a.scaled_score AS s
      FROM a)
SELECT payload_id, school_id, student_id, max(aps_year) AS aps_year,
       'YR' || CAST(max(test_level) AS VARCHAR) || 'O' AS reporting_test,
       max(first_name) AS first_name, max(surname) AS surname,
       CASE WHEN count(*) FILTER (WHERE heading = 'READING') = 1 THEN max(s) FILTER (WHERE heading = 'READING') END AS reading,
       CASE WHEN count(*) FILTER (WHERE heading = 'WRITING') = 1 THEN max(s) FILTER (WHERE heading = 'WRITING') END AS writing,
       CASE WHEN count(*) FILTER (WHERE heading = 'SPELLING') = 1 THEN max(s) FILTER (WHERE heading = 'SPELLING') END AS spelling,
       CASE WHEN count(*) FILTER (WHERE heading = 'NUMERACY') = 1 THEN max(s) FILTER (WHERE heading = 'NUMERACY') END AS numeracy,
       CASE WHEN count(*) FILTER (WHERE heading = 'GRAMMAR & PUNCTUATION') = 1 THEN max(s) FILTER (WHERE heading = 'GRAMMAR & PUNCTUATION') END AS grammar_punctuation
FROM r GROUP BY payload_id, school_id, student_id
