-- Service day as a date with English weekday name, day, month and year.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), d AS (SELECT record_id, try_strptime(datdep, '%d%b%Y')::DATE AS service_day FROM recs)
SELECT record_id, service_day, dayname(service_day) AS day_of_week,
       day(service_day)::INTEGER AS day, month(service_day)::INTEGER AS month, year(service_day)::INTEGER AS year
FROM d
