-- Band of every domain score: 1 plus the cuts at or below it, clamped to the level's range.
WITH d AS (
  SELECT aps_year, school_id, cases_id, reporting_test, 'Reading' AS domain, coalesce(reading, reading_nb) AS score FROM national_outcomes
  UNION ALL SELECT aps_year, school_id, cases_id, reporting_test, 'Writing', coalesce(writing, writing_nb) FROM national_outcomes
  UNION ALL SELECT aps_year, school_id, cases_id, reporting_test, 'Spelling', coalesce(spelling, spelling_nb) FROM national_outcomes
  UNION ALL SELECT aps_year, school_id, cases_id, reporting_test, 'Numeracy', coalesce(numeracy, numeracy_nb) FROM national_outcomes
  UNION ALL SELECT aps_year, school_id, cases_id, reporting_test, 'Grammar and Punctuation',
                   coalesce(grammar_punctuation, grammar_punctuation_nb) FROM national_outcomes),
b AS (
  SELECT *, TRY_CAST(substr(reporting_test, 3, 1) AS INTEGER) AS lvl,
         1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= score)) AS raw
  FROM d)
SELECT aps_year, school_id, cases_id, reporting_test, domain, score,
  CASE WHEN score IS NULL THEN NULL
       WHEN lvl = 3 THEN least(greatest(raw, 1), 6) WHEN lvl = 5 THEN least(greatest(raw, 3), 8)
       WHEN lvl = 7 THEN least(greatest(raw, 4), 9) WHEN lvl = 9 THEN least(greatest(raw, 5), 10)
       ELSE raw END AS band
FROM b
