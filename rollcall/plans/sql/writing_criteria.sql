-- Criterion scores of OK writing sittings, long, with each score's scale value.
WITH flat AS (
  SELECT f.*, w.test_id FROM ({{writing_sittings_flat}}) f
  JOIN (SELECT DISTINCT sitting_id, test_id FROM writing_sittings) w ON w.sitting_id = f.sitting_id),
ok AS (SELECT DISTINCT * EXCLUDE (response, tags) FROM flat WHERE flag = 'OK'),
l AS (
  SELECT sitting_id, school_id, test_id, username, date, 'OE' AS criterion, oe AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'RE' AS criterion, re AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'TS' AS criterion, ts AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'ID' AS criterion, id AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'VOC' AS criterion, voc AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'PARA' AS criterion, para AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'SENT' AS criterion, sent AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'SPUNC' AS criterion, spunc AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'PINS' AS criterion, pins AS score FROM ok
  UNION ALL SELECT sitting_id, school_id, test_id, username, date, 'SP' AS criterion, sp AS score FROM ok)
SELECT l.sitting_id, l.school_id, l.username, l.date, l.criterion, l.score,
       TRY_CAST(s.scale AS DOUBLE) AS scale
FROM l JOIN ({{criteria_scales}}) s
  ON s.test_id = l.test_id AND s.criterion = l.criterion AND s.score = l.score
WHERE l.score IS NOT NULL
