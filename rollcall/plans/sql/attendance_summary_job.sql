-- The job returns the rows of attendance_daily, read back from the table it wrote.
SELECT * FROM ({{attendance_daily}})
