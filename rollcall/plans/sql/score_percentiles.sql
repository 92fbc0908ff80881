-- Share of lower scores and half the equal ones, within test and norm level.
WITH kept AS (
  SELECT *, TRY_CAST(regexp_extract(year_level, '([0-9]+)', 1) AS INTEGER)
            - CAST(month(timezone('Australia/Melbourne', timezone('UTC', completed))) <= 4 AS INTEGER) AS own_level
  FROM test_sittings
  QUALIFY row_number() OVER (PARTITION BY sitting_id ORDER BY updated DESC NULLS LAST) = 1),
s AS (SELECT * REPLACE (CASE WHEN own_level > 10 THEN 10 ELSE own_level END AS own_level) FROM kept
      WHERE scale_score IS NOT NULL AND own_level IS NOT NULL)
SELECT a.sitting_id, any_value(a.school_id) AS school_id, any_value(a.username) AS username, any_value(a.test_id) AS test_id,
       any_value(a.own_level) AS level, any_value(a.scale_score) AS scale_score, count(*) AS group_size,
       100 * (count(*) FILTER (WHERE b.scale_score < a.scale_score)
              + count(*) FILTER (WHERE b.scale_score = a.scale_score) / 2) / count(*) AS percentile
FROM s a JOIN s b ON b.test_id = a.test_id AND b.own_level = a.own_level GROUP BY a.sitting_id
