-- Distinct band cut points with the discipline's domain name.
WITH b AS (SELECT DISTINCT b.level AS level, b.discipline_id AS discipline_id, b.band AS band,
                  b.band_start_point AS band_start_point, b.score_cut_point AS score_cut_point
           FROM (SELECT unnest(bands) AS b FROM national_payloads)),
n AS (SELECT DISTINCT domain_id, domain_name FROM ({{domain_catalog}}))
SELECT b.level, b.discipline_id, b.band, b.band_start_point, b.score_cut_point, n.domain_name
FROM b JOIN n ON n.domain_id = b.discipline_id
