-- Criterion, 0-based score position and scale text of every criterion scale list.
WITH c AS (SELECT test_id, unnest(criteria) AS c FROM test_catalog)
SELECT test_id, c.criterion AS criterion, CAST(i - 1 AS INTEGER) AS score, c.scales[i] AS scale
FROM c, range(1, len(c.scales) + 1) AS g(i)
