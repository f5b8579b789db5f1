-- Planned and real stop timestamps plus the next stop's planned arrival.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), t AS (
  SELECT record_id, source_file, datdep, train_no,
         try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S') AS planned_arr,
         try_strptime(real_date_arr || ' ' || real_time_arr, '%d%b%Y %H:%M:%S') AS real_arr,
         try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S') AS planned_dep,
         try_strptime(real_date_dep || ' ' || real_time_dep, '%d%b%Y %H:%M:%S') AS real_dep
  FROM recs
)
SELECT record_id, planned_arr, real_arr, planned_dep, real_dep,
       lead(planned_arr) OVER (PARTITION BY source_file, datdep, train_no ORDER BY record_id) AS next_planned_arr
FROM t
