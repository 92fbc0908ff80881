-- Report rule scales: (type, grade, score); a NULL score marks a grade known without a score.
SELECT * FROM (VALUES
  ('Academic', 'Outstanding', 1.0), ('Academic', 'Excellent', 0.85), ('Academic', 'Very Good', 0.7),
  ('Academic', 'Good', 0.6), ('Academic', 'Satisfactory', 0.5), ('Academic', 'Below Standard', 0.4),
  ('Academic', 'Unsatisfactory', 0.2), ('Academic', 'Not Shown', NULL),
  ('Academic', 'Did Not Complete', NULL), ('Academic', 'Modified Assessment', NULL),
  ('Work Habits', 'Rarely', 0.25), ('Work Habits', 'Sometimes', 0.5), ('Work Habits', 'Usually', 0.75),
  ('Work Habits', 'Consistently', 1.0), ('Work Habits', 'Not Shown', NULL)
) AS s(type, grade, score)
UNION ALL
SELECT 'Standards', printf('%.1f', h / 2.0), h / 2.0 FROM range(2, 25) AS r(h)
