-- Cross-filled real arrival and departure hour and minute with filled delays; rows without either time left out.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), m AS (
  SELECT record_id, delay_arr, delay_dep,
         hour(try_strptime(real_time_arr, '%H:%M:%S')) * 60 + minute(try_strptime(real_time_arr, '%H:%M:%S')) AS a,
         hour(try_strptime(real_time_dep, '%H:%M:%S')) * 60 + minute(try_strptime(real_time_dep, '%H:%M:%S')) AS d
  FROM recs
)
SELECT record_id,
       (coalesce(a, d) // 60)::INTEGER AS arrival_hour, (coalesce(a, d) % 60)::INTEGER AS arrival_minute,
       (coalesce(d, a) // 60)::INTEGER AS departure_hour, (coalesce(d, a) % 60)::INTEGER AS departure_minute,
       coalesce(delay_arr, 0)::INTEGER AS arrival_delay_seconds, coalesce(delay_dep, -1)::INTEGER AS departure_delay_seconds
FROM m WHERE a IS NOT NULL OR d IS NOT NULL
