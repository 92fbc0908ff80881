-- Gain from one sitting to the next per student and test family; of a repeated sitting the last update counts.
WITH kept AS (
  SELECT * FROM test_sittings
  QUALIFY row_number() OVER (PARTITION BY sitting_id ORDER BY updated DESC NULLS LAST) = 1),
rows AS (
  SELECT k.sitting_id, k.school_id, k.username, coalesce(c.family, k.test_name) AS test, k.scale_score, n.mean, n.sd,
         timezone('Australia/Melbourne', timezone('UTC', k.completed)) AS time
  FROM kept k LEFT JOIN test_catalog c ON c.test_id = k.test_id
  LEFT JOIN (SELECT test_id, n.level AS level, n.mean AS mean, n.sd AS sd
             FROM (SELECT test_id, unnest(norms) AS n FROM test_catalog)) n
    ON n.test_id = k.test_id
   AND n.level = CASE WHEN TRY_CAST(regexp_extract(k.year_level, '([0-9]+)', 1) AS INTEGER)
                           - CAST(month(timezone('Australia/Melbourne', timezone('UTC', k.completed))) <= 4 AS INTEGER) > 10
                      THEN 10
                      ELSE TRY_CAST(regexp_extract(k.year_level, '([0-9]+)', 1) AS INTEGER)
                           - CAST(month(timezone('Australia/Melbourne', timezone('UTC', k.completed))) <= 4 AS INTEGER) END
  WHERE k.completed IS NOT NULL AND k.scale_score IS NOT NULL),
scored AS (SELECT *, (scale_score - mean) / sd AS z FROM rows),
previous AS (
  SELECT *, lag(sitting_id) OVER w AS previous_sitting_id, lag(time) OVER w AS previous_time,
         lag(scale_score) OVER w AS previous_score, lag(z) OVER w AS previous_z
  FROM scored WINDOW w AS (PARTITION BY school_id, username, test ORDER BY time, sitting_id))
SELECT sitting_id, school_id, username, test, time, previous_sitting_id,
       CAST(date_diff('day', CAST(previous_time AS DATE), CAST(time AS DATE)) AS INTEGER) AS days, scale_score,
       scale_score - previous_score AS gain, z - previous_z AS z_change
FROM previous WHERE previous_sitting_id IS NOT NULL
