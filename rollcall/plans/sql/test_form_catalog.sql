-- One row per form id, the first test by test_id winning.
WITH f AS (
  SELECT test_id, f.form_id AS form_id, test_name, family, report_type, f.form_name AS form_name,
         CAST(i AS INTEGER) AS form_position
  FROM (SELECT test_id, test_name, family, report_type, unnest(forms) AS f,
               unnest(range(len(forms))) AS i FROM test_catalog))
SELECT test_id, form_id, test_name, family, report_type, form_name, form_position FROM (
  SELECT *, row_number() OVER (PARTITION BY form_id ORDER BY test_id, form_position) rn FROM f)
WHERE rn = 1
