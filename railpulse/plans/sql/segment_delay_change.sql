-- Delay gained or lost between consecutive stations, per ordered station pair.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), legs AS (
  SELECT ptcar_no AS from_ptcar, delay_dep,
         lead(ptcar_no) OVER w AS to_ptcar, lead(delay_arr) OVER w AS next_delay_arr
  FROM recs WINDOW w AS (PARTITION BY source_file, datdep, train_no ORDER BY record_id)
)
SELECT from_ptcar, to_ptcar, count(*)::BIGINT AS legs,
       avg(next_delay_arr - delay_dep)::DOUBLE AS avg_gain_s,
       max(next_delay_arr - delay_dep)::INTEGER AS max_gain_s
FROM legs
WHERE to_ptcar IS NOT NULL AND delay_dep IS NOT NULL AND next_delay_arr IS NOT NULL
GROUP BY 1, 2
