-- Planned versus real dwell minutes per station over stops with all four times.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), t AS (
  SELECT ptcar_no,
         try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S') AS pa,
         try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S') AS pd,
         try_strptime(real_date_arr || ' ' || real_time_arr, '%d%b%Y %H:%M:%S') AS ra,
         try_strptime(real_date_dep || ' ' || real_time_dep, '%d%b%Y %H:%M:%S') AS rd
  FROM recs
)
SELECT ptcar_no, count(*)::BIGINT AS stops,
       avg(date_diff('second', pa, pd) / 60.0)::DOUBLE AS avg_planned_dwell,
       avg(date_diff('second', ra, rd) / 60.0)::DOUBLE AS avg_real_dwell,
       (avg(date_diff('second', ra, rd) / 60.0) - avg(date_diff('second', pa, pd) / 60.0))::DOUBLE AS avg_excess
FROM t WHERE pa IS NOT NULL AND pd IS NOT NULL AND ra IS NOT NULL AND rd IS NOT NULL
GROUP BY 1
