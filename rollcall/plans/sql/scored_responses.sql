-- Answers joined to their question: ability gap and 0/1 correctness.
SELECT r.payload_id, r.school_id, r.question_id, r.event_identifier, r.domain_name, r.student_id,
       r.scaled_score, q.difficulty, r.scaled_score - q.difficulty AS delta,
       CASE WHEN r.correct THEN 1 ELSE 0 END AS y
FROM ({{attempt_responses}}) r
JOIN ({{question_catalog}}) q ON q.payload_id = r.payload_id AND q.question_id = r.question_id
                            AND q.event_identifier = r.event_identifier
