-- Learning tasks that feed a report.
SELECT * FROM learning_tasks
WHERE is_included_in_report = 'True' AND component_type IS DISTINCT FROM 'Comment'
  AND report_cycle_name IN ('Semester 1 End of Semester', 'Semester 2 End of Semester',
                            'Term 1 Progress', 'Term 3 Progress')
