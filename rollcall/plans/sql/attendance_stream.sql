-- The streamed table holds what the whole table gives.
SELECT * FROM ({{attendance_daily}})
