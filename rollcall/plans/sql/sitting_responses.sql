-- One response per question: a tick when correct, otherwise the answer.
WITH r AS (SELECT sitting_id, form_id, unnest(responses) AS r FROM test_sittings)
SELECT sitting_id, form_id, r.question AS question,
       CASE WHEN r.outcome = 'correct' THEN '✓' ELSE r.answer END AS response
FROM r
