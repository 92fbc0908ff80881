-- Per question: attempts, share correct, mean expected, mean residual and relative difficulty.
WITH e AS ({{expected_scores}}),
a AS (SELECT payload_id, question_id, event_identifier, count(*) AS count,
             avg(y) AS share_correct, avg(expected) AS mean_expected, avg(error) AS mean_error,
             avg(delta) AS mean_delta
      FROM e GROUP BY payload_id, question_id, event_identifier),
q AS ({{question_catalog}})
SELECT a.payload_id, a.question_id, a.event_identifier, q.domain, q.subdomain, q.descriptor,
       q.difficulty, a.count, a.share_correct, a.mean_expected, a.mean_error, a.mean_delta,
       CASE WHEN a.mean_delta < -50 THEN 'Harder' WHEN a.mean_delta < 50 THEN 'At-level'
            ELSE 'Easier' END AS relative
FROM a JOIN q ON q.payload_id = a.payload_id AND q.question_id = a.question_id
             AND q.event_identifier = a.event_identifier
