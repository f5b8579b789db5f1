-- Arrival delay statistics per station and service month over distinct records.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT ptcar_no,
       strftime(try_strptime(datdep, '%d%b%Y'), '%Y-%m') AS month,
       count(delay_arr)::BIGINT AS arrivals,
       avg(delay_arr)::DOUBLE AS avg_delay_arr,
       median(delay_arr)::DOUBLE AS median_delay_arr,
       max(delay_arr)::INTEGER AS max_delay_arr
FROM recs
GROUP BY 1, 2
