-- Morning and afternoon half-days valued 1 present, 0 absent, NULL exempt or unknown.
WITH h AS (
  SELECT school_id, student_code, TRY_CAST(date AS DATE) AS date, 'AM' AS half, am AS code FROM attendance
  UNION ALL
  SELECT school_id, student_code, TRY_CAST(date AS DATE), 'PM', pm FROM attendance)
SELECT school_id, student_code, date, half, code,
  CASE WHEN code IN (626, 901, 902, 903, 904, 919, 929, 701, 702, 801, 804) THEN NULL
       WHEN code IN (100, 600, 602, 603, 604, 606, 608, 609, 611, 612, 613, 614, 620, 624,
                     111, 112, 113, 114, 116, 117, 118, 119) THEN 1
       WHEN code IN (200, 203, 204, 205, 208, 210, 211, 212, 300, 400, 401, 500, 805, 806, 807) THEN 0
  END AS value
FROM h
