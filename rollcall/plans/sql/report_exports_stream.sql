-- The raw table holds every report row exactly as often as the files hold it.
SELECT * FROM semester_reports
