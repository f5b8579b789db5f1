-- One summary row per journey: ends, stops, planned minutes, final and worst arrival delay.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), seq AS (
  SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY source_file, datdep, train_no) AS n,
         try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S') AS pdep,
         try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S') AS parr
  FROM recs WINDOW w AS (PARTITION BY source_file, datdep, train_no ORDER BY record_id)
)
SELECT source_file, datdep, train_no,
       max(ptcar_no) FILTER (WHERE pos = 1)::BIGINT AS first_ptcar,
       max(ptcar_no) FILTER (WHERE pos = n)::BIGINT AS last_ptcar,
       count(*)::INTEGER AS stops,
       (date_diff('second', max(pdep) FILTER (WHERE pos = 1), max(parr) FILTER (WHERE pos = n)) / 60.0)::DOUBLE AS planned_minutes,
       max(delay_arr) FILTER (WHERE pos = n)::INTEGER AS final_delay_arr,
       max(delay_arr)::INTEGER AS max_delay_arr
FROM seq
GROUP BY 1, 2, 3
