-- Average arrival delay by precipitation and temperature band at the stop's station and hour.
WITH grid AS (
  SELECT s.site_id, g.generate_series AS time
  FROM weather_sites s, generate_series(TIMESTAMP '2022-01-01 00:00:00', TIMESTAMP '2022-06-30 23:00:00', INTERVAL 1 HOUR) g
), obs AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM weather_hourly)
  QUALIFY row_number() OVER (PARTITION BY site_id, time ORDER BY file_row DESC) = 1
), dense AS (
  SELECT g.site_id, g.time, o.temp, o.dwpt, o.rhum, o.prcp, o.snow, o.wdir, o.wspd, o.wpgt, o.pres, o.coco
  FROM grid g LEFT JOIN obs o ON o.site_id = g.site_id AND o.time = g.time
), filled AS (
SELECT site_id, time, temp, dwpt, rhum,
       last_value(prcp IGNORE NULLS) OVER w AS prcp,
       coalesce(snow, 0.0) AS snow, wdir, wspd,
       last_value(wpgt IGNORE NULLS) OVER w AS wpgt,
       pres,
       last_value(coco IGNORE NULLS) OVER w AS coco
FROM dense
WINDOW w AS (PARTITION BY site_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), st AS (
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
), site_map AS (
  SELECT l.ptcar_id, b.site_id FROM located l JOIN best b USING (ptcar_id)
), recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), seq AS (
  SELECT record_id, ptcar_no, delay_arr,
         date_trunc('hour', coalesce(try_strptime(real_date_arr || ' ' || real_time_arr, '%d%b%Y %H:%M:%S'),
                                     try_strptime(real_date_dep || ' ' || real_time_dep, '%d%b%Y %H:%M:%S'))) AS hr,
         lead(ptcar_no) OVER w AS next_ptcar_id,
         date_trunc('hour', lead(try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S')) OVER w) AS nhr
  FROM recs WINDOW w AS (PARTITION BY source_file, datdep, train_no ORDER BY record_id)
), joined AS (
  SELECT q.record_id, q.delay_arr, c.temp, c.dwpt, c.rhum, c.prcp, c.snow, c.wdir, c.wspd, c.wpgt, c.pres, c.coco, n.temp AS temp_next, n.dwpt AS dwpt_next, n.rhum AS rhum_next, n.prcp AS prcp_next, n.snow AS snow_next, n.wdir AS wdir_next, n.wspd AS wspd_next, n.wpgt AS wpgt_next, n.pres AS pres_next, n.coco AS coco_next
  FROM seq q
  LEFT JOIN site_map a ON a.ptcar_id = q.ptcar_no
  LEFT JOIN filled c ON c.site_id = a.site_id AND c.time = q.hr
  LEFT JOIN site_map b ON b.ptcar_id = q.next_ptcar_id
  LEFT JOIN filled n ON n.site_id = b.site_id AND n.time = q.nhr
)
SELECT CASE WHEN prcp IS NULL THEN 'unknown' WHEN prcp <= 0 THEN 'none' WHEN prcp <= 1 THEN 'light' ELSE 'heavy' END AS prcp_band,
       CASE WHEN temp IS NULL THEN 'unknown' WHEN temp < 0 THEN 'below_0' WHEN temp < 10 THEN '0_to_10'
            WHEN temp < 20 THEN '10_to_20' ELSE 'above_20' END AS temp_band,
       count(*)::BIGINT AS stops, avg(delay_arr)::DOUBLE AS avg_delay_arr
FROM joined WHERE delay_arr IS NOT NULL GROUP BY 1, 2
