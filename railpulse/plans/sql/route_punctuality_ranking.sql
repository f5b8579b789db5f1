-- Routes of each month ranked by their share of final arrivals less than six minutes late.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), journeys AS (
  SELECT strftime(try_strptime(datdep, '%d%b%Y'), '%Y-%m') AS month,
         list(ptcar_no ORDER BY record_id) AS stop_sequence,
         last(delay_arr ORDER BY record_id) AS final_delay
  FROM recs GROUP BY source_file, datdep, train_no
), routes AS (
  SELECT month, stop_sequence, count(*)::BIGINT AS journeys,
         count(*) FILTER (WHERE final_delay < 360)::BIGINT AS on_time
  FROM journeys WHERE final_delay IS NOT NULL AND month IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT month, rank() OVER (PARTITION BY month ORDER BY 100.0::DOUBLE * on_time / journeys DESC)::INTEGER AS rank,
       stop_sequence, journeys, on_time, (100.0::DOUBLE * on_time / journeys)::DOUBLE AS punctuality
FROM routes
