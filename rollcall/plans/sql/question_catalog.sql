-- Questions of every payload with exemplar image name and link.
SELECT payload_id, q.question_id AS question_id, q.event_identifier AS event_identifier,
       q.difficulty AS difficulty, q.domain AS domain, q.subdomain AS subdomain,
       q.descriptor AS descriptor, q.exemplar_item AS exemplar_item,
       right(q.exemplar_item, 9) AS image_name,
       'https://items.example.invalid/' || right(q.exemplar_item, 9) AS image_url
FROM (SELECT payload_id, unnest(questions) AS q FROM national_payloads)
