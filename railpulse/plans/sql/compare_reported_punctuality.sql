-- Reported monthly punctuality beside the punctuality computed from the feed (threshold 360 s).
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), computed AS (
  SELECT ptcar_no, strftime(try_strptime(datdep, '%d%b%Y'), '%Y-%m') AS month,
         count(*) AS arrivals,
         100.0 * count(*) FILTER (WHERE delay_arr < 360) / count(*) AS punctuality
  FROM recs WHERE delay_arr IS NOT NULL GROUP BY 1, 2
)
SELECT r.operational_point_id::BIGINT AS operational_point_id, r.report_month,
       r.punctuality::DOUBLE AS reported, c.punctuality::DOUBLE AS computed,
       c.arrivals::BIGINT AS arrivals, (c.punctuality - r.punctuality)::DOUBLE AS difference
FROM monthly_punctuality r
LEFT JOIN computed c ON c.ptcar_no = r.operational_point_id AND c.month = r.report_month
