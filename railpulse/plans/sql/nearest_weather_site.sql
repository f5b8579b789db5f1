-- Nearest site within 35 km of each current station with coordinates, by checking every site.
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
)
SELECT l.ptcar_id, b.site_id, b.d::DOUBLE AS distance_km FROM located l LEFT JOIN best b USING (ptcar_id)
