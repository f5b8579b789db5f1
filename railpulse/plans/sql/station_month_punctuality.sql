-- Share of arrivals under 360 s of delay per station and service month.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT ptcar_no,
       strftime(try_strptime(datdep, '%d%b%Y'), '%Y-%m') AS month,
       count(*)::BIGINT AS arrivals,
       count(*) FILTER (WHERE delay_arr < 360)::BIGINT AS on_time,
       (100.0 * count(*) FILTER (WHERE delay_arr < 360) / count(*))::DOUBLE AS punctuality
FROM recs
WHERE delay_arr IS NOT NULL
GROUP BY 1, 2
