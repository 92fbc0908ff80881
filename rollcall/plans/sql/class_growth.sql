-- Class means of test growth, shrunk by the variances within and between the classes of a school.
WITH r AS (
  SELECT a.school_id, a.class_id, a.test, g.z_change AS z
  FROM ({{score_growth}}) g JOIN ({{class_at_test}}) a USING (sitting_id) WHERE g.z_change IS NOT NULL),
m AS (SELECT school_id, test, avg(z) AS m, count(*) AS N, count(DISTINCT class_id) AS G FROM r GROUP BY ALL),
c AS (SELECT school_id, test, class_id, avg(z) AS c, count(*) AS n FROM r GROUP BY ALL),
w AS (SELECT school_id, test, sum((r.z - c.c) ** 2) AS spread FROM r JOIN c USING (school_id, test, class_id) GROUP BY ALL),
v AS (
  SELECT school_id, test, any_value(m.m) AS m, any_value(m.N) AS N, any_value(m.G) AS G,
         sum(c.n * (c.c - m.m) ** 2) AS apart, sum(c.n ** 2) AS squares
  FROM c JOIN m USING (school_id, test) GROUP BY ALL),
b AS (SELECT *, CASE WHEN N > G THEN spread / (N - G) END AS within FROM v JOIN w USING (school_id, test)),
e AS (SELECT *, CASE WHEN N - squares / N > 1e-12 THEN greatest((apart - (G - 1) * within) / (N - squares / N), 0) END AS between_
      FROM b)
SELECT c.class_id, test, school_id, c.n AS gains, c.c AS mean_gain, e.m AS school_mean,
       e.m + coalesce(CASE WHEN e.between_ + e.within / c.n > 0
                           THEN (c.c - e.m) * e.between_ / (e.between_ + e.within / c.n) END, 0) AS estimate
FROM c JOIN e USING (school_id, test)
