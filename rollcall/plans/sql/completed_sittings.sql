-- Sittings of one test completed between two local midnights, both included.
WITH s AS (SELECT unnest(sittings) AS s FROM candidates)
SELECT DISTINCT s.form_id AS form_id, s.sitting_id AS sitting_id FROM s
WHERE s.test_name = 'Maths Adaptive 3rd Series'
  AND timezone('UTC', s.completed) >= timezone('Australia/Melbourne', TIMESTAMP '2021-01-01 00:00:00')
  AND timezone('UTC', s.completed) <= timezone('Australia/Melbourne', TIMESTAMP '2021-12-31 00:00:00')
