-- Top-two and bottom-two band flags per year level.
WITH b AS (SELECT *, TRY_CAST(substr(reporting_test, 3, 1) AS INTEGER) AS lvl FROM ({{outcome_bands}}))
SELECT aps_year, school_id, cases_id, reporting_test, domain, band,
  CASE WHEN band IS NULL THEN NULL ELSE band >= CASE lvl WHEN 3 THEN 5 WHEN 5 THEN 7 WHEN 7 THEN 8 WHEN 9 THEN 9 END END AS top_two,
  CASE WHEN band IS NULL THEN NULL ELSE band <= CASE lvl WHEN 3 THEN 2 WHEN 5 THEN 4 WHEN 7 THEN 5 WHEN 9 THEN 6 END END AS bottom_two
FROM b
