-- After all files arrive the streamed summary equals the batch summary.
SELECT * FROM ({{results_summary}})
