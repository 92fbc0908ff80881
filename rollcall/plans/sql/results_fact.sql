-- All scored results from learning tasks and semester reports, duplicates kept.
SELECT * FROM ({{learning_task_results}})
UNION ALL
SELECT * FROM ({{semester_report_results}})
