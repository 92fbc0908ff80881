-- The published table holds exactly the results summary rows.
SELECT * FROM ({{results_summary}})
