-- Every item of every form with test and form labels.
WITH f AS (SELECT t.test_id, t.test_name, unnest(t.forms) AS f FROM test_catalog t),
i AS (SELECT test_id, test_name, f.form_id AS form_id, f.form_name AS form_name,
             unnest(f.items) AS it FROM f)
SELECT test_id, test_name, form_id, form_name, CAST(it.position AS INTEGER) AS position,
       it.classification AS classification, it.difficulty AS difficulty
FROM i
