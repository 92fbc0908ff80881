-- Domains of every payload.
SELECT payload_id, school_id, d.domain_id AS domain_id, d.domain_name AS domain_name
FROM (SELECT payload_id, school_id, unnest(domains) AS d FROM national_payloads)
