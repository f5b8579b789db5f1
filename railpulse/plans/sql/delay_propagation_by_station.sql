-- Arrival delay still there at departure, per station and planned hour.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), calls AS (
  SELECT ptcar_no, delay_arr AS a, delay_dep AS d,
         CAST(split_part(coalesce(planned_time_dep, planned_time_arr), ':', 1) AS INTEGER) AS hour
  FROM recs WHERE delay_arr IS NOT NULL AND delay_dep IS NOT NULL
)
SELECT ptcar_no, hour, count(*)::BIGINT AS stops, avg(d - a)::DOUBLE AS avg_change_s,
       count(*) FILTER (WHERE a > 0)::BIGINT AS late_stops,
       (sum(least(greatest(d, 0), a)) FILTER (WHERE a > 0) / sum(a) FILTER (WHERE a > 0))::DOUBLE AS carried_share
FROM calls WHERE hour IS NOT NULL GROUP BY 1, 2
