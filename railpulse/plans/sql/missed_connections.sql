-- Planned transfers between different journeys per station and month, and those with too little time really left.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), t AS (
  SELECT record_id, source_file, datdep, train_no, ptcar_no,
         try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S') AS planned_arr,
         try_strptime(real_date_arr || ' ' || real_time_arr, '%d%b%Y %H:%M:%S') AS real_arr,
         try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S') AS planned_dep,
         try_strptime(real_date_dep || ' ' || real_time_dep, '%d%b%Y %H:%M:%S') AS real_dep
  FROM recs
), transfers AS (
  SELECT a.ptcar_no, strftime(a.planned_arr, '%Y-%m') AS month, d.real_dep < a.real_arr + INTERVAL 5 MINUTE AS broken
  FROM t a JOIN t d ON d.ptcar_no = a.ptcar_no
   AND d.planned_dep BETWEEN a.planned_arr + INTERVAL 5 MINUTE AND a.planned_arr + INTERVAL 15 MINUTE
  WHERE a.real_arr IS NOT NULL AND d.real_dep IS NOT NULL
    AND (a.source_file, a.datdep, a.train_no) <> (d.source_file, d.datdep, d.train_no)
)
SELECT ptcar_no, month, count(*) AS connections, count_if(broken)::BIGINT AS missed, count_if(broken) / count(*) AS missed_share
FROM transfers GROUP BY ALL
