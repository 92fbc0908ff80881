-- Ability bins around each question's difficulty for in-range sittings.
WITH s AS (
  SELECT * FROM test_sittings
  WHERE scale_score IS NOT NULL
    AND timezone('UTC', completed) > timezone('Australia/Melbourne', TIMESTAMP '2020-01-01 00:00:00')
    AND timezone('UTC', completed) < timezone('Australia/Melbourne', TIMESTAMP '2024-12-31 00:00:00')),
q AS (SELECT form_id, position AS question, difficulty FROM ({{item_catalog}})),
x AS (SELECT s.sitting_id, s.form_id, s.scale_score, s.responses, q.question, q.difficulty
      FROM s JOIN q ON q.form_id = s.form_id),
p AS (
  SELECT form_id, question, difficulty, count(*) AS n, avg(scale_score - difficulty) AS gap
  FROM x GROUP BY form_id, question, difficulty),
p2 AS (SELECT *, CASE WHEN n > 500 THEN 5 WHEN n > 400 THEN 4 ELSE 3 END AS k,
              CASE WHEN n > 500 THEN 10.0 WHEN n > 400 THEN 14.0 ELSE 18.0 END AS w FROM p),
p3 AS (SELECT *, CAST(round_even(2 * gap / w, 0) AS INTEGER) AS o FROM p2),
b AS (
  SELECT x.*, p3.k, p3.w, p3.o,
    (SELECT count(*) FROM range(1, p3.k) r(i)
      WHERE x.scale_score >= x.difficulty - (p3.k - p3.o) * p3.w / 2.0 + r.i * p3.w) AS bin
  FROM x JOIN p3 ON p3.form_id = x.form_id AND p3.question = x.question)
SELECT sitting_id, form_id, question, scale_score, CAST(bin AS INTEGER) AS bin,
  CASE WHEN (o - k) % 2 <> 0
    THEN ['Exceptionally below', 'Exceedingly below', 'Very below', 'Below', 'Similar', 'Above',
          'Very above', 'Exceedingly above', 'Exceptionally above', 'Extraordinarily above',
          'Astronomically above'][least(greatest(5 + CAST(floor((o - k) / 2.0) AS INTEGER) + bin, 0), 10) + 1]
    ELSE ['Exceptionally below', 'Exceedingly below', 'Very below', 'Below', 'Slightly below',
          'Slightly above', 'Above', 'Very above', 'Exceedingly above', 'Exceptionally above',
          'Extraordinarily above', 'Astronomically above'][least(greatest(5 + CAST(floor((o - k) / 2.0) AS INTEGER) + bin, 0), 11) + 1]
  END AS label
FROM b
