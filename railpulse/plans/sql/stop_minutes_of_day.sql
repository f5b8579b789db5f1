-- Minutes since midnight of the four clock times, seconds dropped.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT record_id,
       (hour(try_strptime(planned_time_arr, '%H:%M:%S')) * 60 + minute(try_strptime(planned_time_arr, '%H:%M:%S')))::INTEGER AS planned_arr_min,
       (hour(try_strptime(real_time_arr, '%H:%M:%S')) * 60 + minute(try_strptime(real_time_arr, '%H:%M:%S')))::INTEGER AS real_arr_min,
       (hour(try_strptime(planned_time_dep, '%H:%M:%S')) * 60 + minute(try_strptime(planned_time_dep, '%H:%M:%S')))::INTEGER AS planned_dep_min,
       (hour(try_strptime(real_time_dep, '%H:%M:%S')) * 60 + minute(try_strptime(real_time_dep, '%H:%M:%S')))::INTEGER AS real_dep_min
FROM recs
