-- Reporting date per report file from its base name; no year means rejected.
WITH f AS (
  SELECT DISTINCT school_id, source_file, regexp_extract(source_file, '([^/\\]*)$', 1) AS name
  FROM semester_reports),
p AS (
  SELECT *, TRY_CAST(regexp_extract(name, '(2[0-9]{3})', 1) AS INTEGER) AS yr,
         lower(regexp_extract(name, '(?i)sem[a-z ]*(1|2|one|two)', 1)) AS sem,
         lower(regexp_extract(name, '(?i)ter[a-z ]*([1-4]|one|two|three|four)', 1)) AS term,
         regexp_matches(name, '[Ii]nterim|[Pp]rogress|[Mm]id') AS interim
  FROM f),
q AS (
  SELECT *, CASE
      WHEN sem IN ('1', 'one') AND interim THEN make_date(yr, 3, 31)
      WHEN sem IN ('2', 'two') AND interim THEN make_date(yr, 9, 30)
      WHEN sem IN ('1', 'one') THEN make_date(yr, 6, 30)
      WHEN sem IN ('2', 'two') THEN make_date(yr, 12, 31)
      WHEN term IN ('1', 'one') THEN make_date(yr, 3, 31)
      WHEN term IN ('2', 'two') THEN make_date(yr, 6, 30)
      WHEN term IN ('3', 'three') THEN make_date(yr, 9, 30)
      ELSE make_date(yr, 12, 31) END AS d
  FROM p)
SELECT school_id, source_file, CASE WHEN yr IS NULL THEN NULL ELSE d END AS period,
       yr IS NULL AS rejected
FROM q
