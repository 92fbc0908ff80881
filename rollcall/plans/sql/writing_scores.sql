-- One writing result per student and local test date, smallest sitting id first.
WITH f AS (SELECT *, CAST(date AS DATE) AS test_date FROM ({{writing_sittings_flat}})),
r AS (SELECT *, row_number() OVER (PARTITION BY school_id, username, test_date ORDER BY sitting_id) rn FROM f)
SELECT school_id, username, test_date,
       TRY_CAST(regexp_extract(year_level, '([0-9]+)', 1) AS INTEGER) AS year_level,
       TRY_CAST(regexp_extract(year_level, '([0-9]+)', 1) AS INTEGER)
         - CASE WHEN month(date) <= 4 THEN 1 ELSE 0 END AS effective_level,
       flag, score, scale, band, response
FROM r WHERE rn = 1
