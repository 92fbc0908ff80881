-- Every assigned sitting, Completed or Incomplete, with local dd-MM-yyyy dates.
WITH s AS (SELECT candidate_id, username, unnest(sittings) AS s FROM candidates)
SELECT candidate_id, username, s.sitting_id AS sitting_id, s.test_name AS test_name,
       s.form_name AS form_name,
       CASE WHEN s.completed IS NOT NULL THEN 'Completed' ELSE 'Incomplete' END AS status,
       strftime(timezone('Australia/Melbourne', timezone('UTC', s.created)), '%d-%m-%Y') AS assigned,
       strftime(timezone('Australia/Melbourne', timezone('UTC', s.completed)), '%d-%m-%Y') AS completed_on
FROM s
