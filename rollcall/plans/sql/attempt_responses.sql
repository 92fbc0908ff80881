-- One row per answer of every attempt.
WITH a AS (SELECT payload_id, school_id, unnest(attempts) AS a FROM national_payloads),
r AS (SELECT payload_id, school_id, a, unnest(a.answers) AS r FROM a)
SELECT payload_id, school_id, a.event_identifier AS event_identifier, a.discipline_id AS discipline_id,
       a.scaled_score AS scaled_score, a.domain.domain_name AS domain_name,
       a.student.student_id AS student_id, a.student.test_level AS test_level,
       a.student.first_name AS first_name, a.student.last_name AS last_name,
       coalesce(a.student.metadata.school_student_id, '') AS school_student_id,
       r.correct AS correct, r.question_no AS question_no, r.question_id AS question_id,
       r.question_identifier AS question_identifier, r.performance AS performance,
       r.writing_response AS writing_response
FROM r
