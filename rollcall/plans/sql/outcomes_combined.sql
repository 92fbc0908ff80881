-- All years of outcomes, wide: score, band and flags per domain.
WITH o AS (SELECT *, TRY_CAST(substr(reporting_test, 3, 1) AS INTEGER) AS lvl FROM national_outcomes),
b AS (SELECT aps_year, school_id, reporting_test, first_name, second_name, surname, cases_id, home_group,
       date_of_birth, gender, lbote, atsi, lvl,
  coalesce(reading, reading_nb) AS reading,
  CASE WHEN coalesce(reading, reading_nb) IS NULL THEN NULL WHEN lvl = 3 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(reading, reading_nb)))), 1), 6) WHEN lvl = 5 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(reading, reading_nb)))), 3), 8) WHEN lvl = 7 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(reading, reading_nb)))), 4), 9) WHEN lvl = 9 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(reading, reading_nb)))), 5), 10) ELSE (1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(reading, reading_nb)))) END AS reading_band,
  coalesce(writing, writing_nb) AS writing,
  CASE WHEN coalesce(writing, writing_nb) IS NULL THEN NULL WHEN lvl = 3 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(writing, writing_nb)))), 1), 6) WHEN lvl = 5 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(writing, writing_nb)))), 3), 8) WHEN lvl = 7 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(writing, writing_nb)))), 4), 9) WHEN lvl = 9 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(writing, writing_nb)))), 5), 10) ELSE (1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(writing, writing_nb)))) END AS writing_band,
  coalesce(spelling, spelling_nb) AS spelling,
  CASE WHEN coalesce(spelling, spelling_nb) IS NULL THEN NULL WHEN lvl = 3 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(spelling, spelling_nb)))), 1), 6) WHEN lvl = 5 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(spelling, spelling_nb)))), 3), 8) WHEN lvl = 7 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(spelling, spelling_nb)))), 4), 9) WHEN lvl = 9 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(spelling, spelling_nb)))), 5), 10) ELSE (1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(spelling, spelling_nb)))) END AS spelling_band,
  coalesce(numeracy, numeracy_nb) AS numeracy,
  CASE WHEN coalesce(numeracy, numeracy_nb) IS NULL THEN NULL WHEN lvl = 3 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(numeracy, numeracy_nb)))), 1), 6) WHEN lvl = 5 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(numeracy, numeracy_nb)))), 3), 8) WHEN lvl = 7 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(numeracy, numeracy_nb)))), 4), 9) WHEN lvl = 9 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(numeracy, numeracy_nb)))), 5), 10) ELSE (1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(numeracy, numeracy_nb)))) END AS numeracy_band,
  coalesce(grammar_punctuation, grammar_punctuation_nb) AS grammar_punctuation,
  CASE WHEN coalesce(grammar_punctuation, grammar_punctuation_nb) IS NULL THEN NULL WHEN lvl = 3 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(grammar_punctuation, grammar_punctuation_nb)))), 1), 6) WHEN lvl = 5 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(grammar_punctuation, grammar_punctuation_nb)))), 3), 8) WHEN lvl = 7 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(grammar_punctuation, grammar_punctuation_nb)))), 4), 9) WHEN lvl = 9 THEN least(greatest((1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(grammar_punctuation, grammar_punctuation_nb)))), 5), 10) ELSE (1 + len(list_filter([270, 322, 374, 426, 478, 530, 582, 634, 686], lambda c: c <= coalesce(grammar_punctuation, grammar_punctuation_nb)))) END AS grammar_punctuation_band
  FROM o)
SELECT aps_year, school_id, reporting_test, first_name, second_name, surname, cases_id, home_group,
       date_of_birth, gender, lbote, atsi,
  reading, reading_band,
  CASE WHEN reading_band IS NULL THEN NULL ELSE reading_band >= CASE lvl WHEN 3 THEN 5 WHEN 5 THEN 7 WHEN 7 THEN 8 WHEN 9 THEN 9 END END AS reading_top_two,
  CASE WHEN reading_band IS NULL THEN NULL ELSE reading_band <= CASE lvl WHEN 3 THEN 2 WHEN 5 THEN 4 WHEN 7 THEN 5 WHEN 9 THEN 6 END END AS reading_bottom_two,
  writing, writing_band,
  CASE WHEN writing_band IS NULL THEN NULL ELSE writing_band >= CASE lvl WHEN 3 THEN 5 WHEN 5 THEN 7 WHEN 7 THEN 8 WHEN 9 THEN 9 END END AS writing_top_two,
  CASE WHEN writing_band IS NULL THEN NULL ELSE writing_band <= CASE lvl WHEN 3 THEN 2 WHEN 5 THEN 4 WHEN 7 THEN 5 WHEN 9 THEN 6 END END AS writing_bottom_two,
  spelling, spelling_band,
  CASE WHEN spelling_band IS NULL THEN NULL ELSE spelling_band >= CASE lvl WHEN 3 THEN 5 WHEN 5 THEN 7 WHEN 7 THEN 8 WHEN 9 THEN 9 END END AS spelling_top_two,
  CASE WHEN spelling_band IS NULL THEN NULL ELSE spelling_band <= CASE lvl WHEN 3 THEN 2 WHEN 5 THEN 4 WHEN 7 THEN 5 WHEN 9 THEN 6 END END AS spelling_bottom_two,
  numeracy, numeracy_band,
  CASE WHEN numeracy_band IS NULL THEN NULL ELSE numeracy_band >= CASE lvl WHEN 3 THEN 5 WHEN 5 THEN 7 WHEN 7 THEN 8 WHEN 9 THEN 9 END END AS numeracy_top_two,
  CASE WHEN numeracy_band IS NULL THEN NULL ELSE numeracy_band <= CASE lvl WHEN 3 THEN 2 WHEN 5 THEN 4 WHEN 7 THEN 5 WHEN 9 THEN 6 END END AS numeracy_bottom_two,
  grammar_punctuation, grammar_punctuation_band,
  CASE WHEN grammar_punctuation_band IS NULL THEN NULL ELSE grammar_punctuation_band >= CASE lvl WHEN 3 THEN 5 WHEN 5 THEN 7 WHEN 7 THEN 8 WHEN 9 THEN 9 END END AS grammar_punctuation_top_two,
  CASE WHEN grammar_punctuation_band IS NULL THEN NULL ELSE grammar_punctuation_band <= CASE lvl WHEN 3 THEN 2 WHEN 5 THEN 4 WHEN 7 THEN 5 WHEN 9 THEN 6 END END AS grammar_punctuation_bottom_two
FROM b
