-- Per file and route: journeys, highest stop number and shortest planned leg.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), legs AS (
  SELECT *, date_diff('second',
           try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S'),
           lead(try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S'))
             OVER (PARTITION BY source_file, datdep, train_no ORDER BY record_id)) / 60.0 AS leg
  FROM recs
), j AS (
  SELECT source_file, datdep, train_no, list(ptcar_no ORDER BY record_id) AS stop_sequence,
         count(*) AS stops, min(leg) AS min_leg
  FROM legs GROUP BY 1, 2, 3
)
SELECT source_file, stop_sequence, count(*)::BIGINT AS journeys,
       (max(stops) - 1)::INTEGER AS max_stop_number, min(min_leg)::DOUBLE AS min_leg_min
FROM j GROUP BY 1, 2
