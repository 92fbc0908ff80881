-- Expected chance of a correct answer from the group's fitted curve, and the residual.
WITH s AS ({{scored_responses}}),
f AS (SELECT * FROM ({{fit_domain_curves}}) WHERE converged)
SELECT s.payload_id, s.question_id, s.event_identifier, s.domain_name, s.student_id, s.delta, s.y,
       1 / (1 + exp(-(f.intercept + f.slope * s.delta))) AS expected,
       s.y - 1 / (1 + exp(-(f.intercept + f.slope * s.delta))) AS error
FROM s JOIN f ON f.payload_id = s.payload_id AND f.domain_name = s.domain_name
