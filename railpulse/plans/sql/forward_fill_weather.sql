-- The hourly grid with prcp, coco and wpgt carried forward per site and snow gaps zeroed.
WITH grid AS (
  SELECT s.site_id, g.generate_series AS time
  FROM weather_sites s, generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2022-06-30 23:00:00', INTERVAL 1 HOUR) g
), obs AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM weather_hourly)
  QUALIFY row_number() OVER (PARTITION BY site_id, time ORDER BY file_row DESC) = 1
), dense AS (
  SELECT g.site_id, g.time, o.temp, o.dwpt, o.rhum, o.prcp, o.snow, o.wdir, o.wspd, o.wpgt, o.pres, o.coco
  FROM grid g LEFT JOIN obs o ON o.site_id = g.site_id AND o.time = g.time
)
SELECT site_id, time, temp, dwpt, rhum,
       last_value(prcp IGNORE NULLS) OVER w AS prcp,
       coalesce(snow, 0.0) AS snow, wdir, wspd,
       last_value(wpgt IGNORE NULLS) OVER w AS wpgt,
       pres,
       last_value(coco IGNORE NULLS) OVER w AS coco
FROM dense
WINDOW w AS (PARTITION BY site_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
