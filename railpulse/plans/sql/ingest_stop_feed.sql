-- Typed, de-duplicated stop rows; rows with an unreadable service day, date or time are left out.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), t AS (
  SELECT *, try_strptime(datdep, '%d%b%Y')::DATE AS service_day,
         try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S') AS planned_arr,
         try_strptime(real_date_arr || ' ' || real_time_arr, '%d%b%Y %H:%M:%S') AS real_arr,
         try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S') AS planned_dep,
         try_strptime(real_date_dep || ' ' || real_time_dep, '%d%b%Y %H:%M:%S') AS real_dep
  FROM recs
)
SELECT source_file, record_id, train_no, ptcar_no AS ptcar_id, service_day, planned_arr, real_arr, planned_dep, real_dep,
       delay_arr, delay_dep, trim(relation, e' \t\n\r') AS relation, trim(train_serv, e' \t\n\r') AS train_serv,
       trim(relation_direction, e' \t\n\r') AS relation_direction, trim(ptcar_lg_nm_nl, e' \t\n\r') AS station_name
FROM t
WHERE service_day IS NOT NULL
  AND (planned_date_arr IS NULL OR try_strptime(planned_date_arr, '%d%b%Y') IS NOT NULL)
  AND (real_date_arr IS NULL OR try_strptime(real_date_arr, '%d%b%Y') IS NOT NULL)
  AND (planned_date_dep IS NULL OR try_strptime(planned_date_dep, '%d%b%Y') IS NOT NULL)
  AND (real_date_dep IS NULL OR try_strptime(real_date_dep, '%d%b%Y') IS NOT NULL)
  AND (planned_time_arr IS NULL OR try_strptime(planned_time_arr, '%H:%M:%S') IS NOT NULL)
  AND (real_time_arr IS NULL OR try_strptime(real_time_arr, '%H:%M:%S') IS NOT NULL)
  AND (planned_time_dep IS NULL OR try_strptime(planned_time_dep, '%H:%M:%S') IS NOT NULL)
  AND (real_time_dep IS NULL OR try_strptime(real_time_dep, '%H:%M:%S') IS NOT NULL)
