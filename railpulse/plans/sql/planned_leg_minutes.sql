-- Planned minutes from each stop's departure to the next stop's arrival.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), t AS (
  SELECT record_id,
         try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S') AS pdep,
         lead(try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S'))
           OVER (PARTITION BY source_file, datdep, train_no ORDER BY record_id) AS next_parr
  FROM recs
)
SELECT record_id, (date_diff('second', pdep, next_parr) / 60.0)::DOUBLE AS planned_leg_min FROM t
