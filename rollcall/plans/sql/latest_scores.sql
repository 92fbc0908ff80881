-- Latest score row per student and family; ties to the greatest sitting id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY school_id, username, test
                               ORDER BY time DESC, sitting_id DESC) AS rn
  FROM ({{sitting_scores}}))
WHERE rn = 1
