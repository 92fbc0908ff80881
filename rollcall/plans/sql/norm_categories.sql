-- Norm-referenced category per sitting: level from the year level, less one early in the year.
WITH n AS (SELECT t.test_id, unnest(t.norms) AS n FROM test_catalog t),
norms AS (SELECT test_id, CAST(n.level AS INTEGER) AS level, n.mean AS mean, n.sd AS sd FROM n),
s AS (
  SELECT s.*, TRY_CAST(regexp_extract(year_level, '([0-9]+)', 1) AS INTEGER)
           - CAST(month(timezone('Australia/Melbourne', timezone('UTC', completed))) <= 4 AS INTEGER) AS own_level, CASE WHEN own_level > 10 THEN 10 ELSE own_level END AS level
  FROM test_sittings s),
z AS (SELECT s.*, (s.scale_score - norms.mean) / norms.sd AS z
      FROM s LEFT JOIN norms ON norms.test_id = s.test_id AND norms.level = s.level)
SELECT sitting_id, school_id, username, test_id, level, z,
       CASE WHEN z IS NULL THEN NULL WHEN z < -1.75 THEN 'Very low' WHEN z < -0.75 THEN 'Low'
            WHEN z < 0.75 THEN 'Average' WHEN z < 1.75 THEN 'High' ELSE 'Very high' END AS category
FROM z
