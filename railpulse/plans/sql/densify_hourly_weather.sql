-- Every site and hour of the period; the last observation in file order wins, missing hours are empty.
WITH grid AS (
  SELECT s.site_id, g.generate_series AS time
  FROM weather_sites s, generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2022-06-30 23:00:00', INTERVAL 1 HOUR) g
), obs AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM weather_hourly)
  QUALIFY row_number() OVER (PARTITION BY site_id, time ORDER BY file_row DESC) = 1
)
SELECT g.site_id, g.time, o.temp, o.dwpt, o.rhum, o.prcp, o.snow, o.wdir, o.wspd, o.wpgt, o.pres, o.coco,
       (o.site_id IS NOT NULL) AS observed
FROM grid g LEFT JOIN obs o ON o.site_id = g.site_id AND o.time = g.time
