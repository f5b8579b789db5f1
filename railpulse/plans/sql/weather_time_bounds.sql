-- Per file, the first and last real arrival, floored to the hour.
WITH t AS (
  SELECT source_file, try_strptime(real_date_arr || ' ' || real_time_arr, '%d%b%Y %H:%M:%S') AS ra FROM stop_events
)
SELECT source_file, date_trunc('hour', min(ra)) AS start_hour, date_trunc('hour', max(ra)) AS end_hour
FROM t WHERE ra IS NOT NULL GROUP BY 1
