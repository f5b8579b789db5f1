-- Reported punctuality of each stop's station for the month of its service day.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT r.record_id, m.punctuality::DOUBLE AS punctuality, m.trains_counted::BIGINT AS trains_counted
FROM recs r
LEFT JOIN monthly_punctuality m
  ON m.operational_point_id = r.ptcar_no
 AND m.report_month = strftime(try_strptime(r.datdep, '%d%b%Y'), '%Y-%m')
