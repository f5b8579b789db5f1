-- Journeys with a planned leg below 0 minutes.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), legs AS (
  SELECT source_file, datdep, train_no,
         row_number() OVER w - 1 AS stop_number,
         date_diff('second',
           try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S'),
           lead(try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S')) OVER w) / 60.0 AS leg
  FROM recs WINDOW w AS (PARTITION BY source_file, datdep, train_no ORDER BY record_id)
)
SELECT source_file, datdep, train_no, min(leg)::DOUBLE AS min_leg_min,
       count(*) FILTER (WHERE leg < 0)::INTEGER AS bad_legs,
       min(stop_number) FILTER (WHERE leg < 0)::INTEGER AS first_bad_stop
FROM legs GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE leg < 0) > 0
