-- Feed stations per file that get no weather, with the reason.
WITH st AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM stations)
  QUALIFY row_number() OVER (PARTITION BY ptcar_id ORDER BY file_row DESC) = 1
), located AS (SELECT * FROM st WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT l.ptcar_id, w.site_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(w.latitude - l.latitude) / 2), 2)
           + cos(radians(l.latitude)) * cos(radians(w.latitude)) * pow(sin(radians(w.longitude - l.longitude) / 2), 2)))) AS d
  FROM located l CROSS JOIN weather_sites w
), best AS (
  SELECT ptcar_id, site_id, d FROM pairs WHERE d <= 35
  QUALIFY row_number() OVER (PARTITION BY ptcar_id ORDER BY d, site_id) = 1
), bounds AS (
  SELECT source_file,
         date_trunc('hour', min(try_strptime(real_date_arr || ' ' || real_time_arr, '%d%b%Y %H:%M:%S'))) AS start_hour,
         date_trunc('hour', max(try_strptime(real_date_arr || ' ' || real_time_arr, '%d%b%Y %H:%M:%S'))) AS end_hour
  FROM stop_events GROUP BY 1
), feed_pairs AS (
  SELECT DISTINCT source_file, ptcar_no FROM stop_events
), p AS (
  SELECT p.source_file, p.ptcar_no, (l.ptcar_id IS NOT NULL) AS located, b.site_id, bd.start_hour, bd.end_hour
  FROM feed_pairs p LEFT JOIN located l ON l.ptcar_id = p.ptcar_no
  LEFT JOIN best b ON b.ptcar_id = p.ptcar_no
  LEFT JOIN bounds bd ON bd.source_file = p.source_file
), r AS (
  SELECT source_file, ptcar_no, site_id,
         CASE WHEN NOT located THEN 'no_coordinates'
              WHEN site_id IS NULL THEN 'no_site'
              WHEN NOT EXISTS (SELECT 1 FROM weather_hourly w WHERE w.site_id = p.site_id
                               AND w.time BETWEEN p.start_hour AND p.end_hour) THEN 'no_observations'
         END AS reason
  FROM p
)
SELECT source_file, ptcar_no, site_id, reason FROM r WHERE reason IS NOT NULL
