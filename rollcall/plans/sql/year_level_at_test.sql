-- The year level whose history interval strictly contains the sitting's update time.
SELECT sitting_id, updated,
       list_filter(year_history, lambda h: h.start_sec < epoch(updated) AND h.end_sec > epoch(updated))[1].value
         AS year_level_at_test
FROM test_sittings
