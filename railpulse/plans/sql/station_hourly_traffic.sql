-- Train calls and distinct trains per station and planned hour of day.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), calls AS (
  SELECT ptcar_no, train_no,
         CAST(split_part(coalesce(planned_time_dep, planned_time_arr), ':', 1) AS INTEGER) AS hour
  FROM recs
)
SELECT ptcar_no, hour, count(*)::BIGINT AS calls, count(DISTINCT train_no)::BIGINT AS trains
FROM calls WHERE hour IS NOT NULL GROUP BY 1, 2
