-- The ten journeys with the largest final arrival delay per service month.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), seq AS (
  SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY source_file, datdep, train_no) AS n
  FROM recs WINDOW w AS (PARTITION BY source_file, datdep, train_no ORDER BY record_id)
), j AS (
  SELECT source_file, datdep, train_no, try_strptime(datdep, '%d%b%Y') AS day,
         max(delay_arr) FILTER (WHERE pos = n) AS final_delay_arr
  FROM seq GROUP BY 1, 2, 3
)
SELECT month, rank::INTEGER AS rank, source_file, datdep, train_no, final_delay_arr::INTEGER AS final_delay_arr
FROM (
  SELECT *, strftime(day, '%Y-%m') AS month,
         row_number() OVER (PARTITION BY strftime(day, '%Y-%m')
                            ORDER BY final_delay_arr DESC, day, train_no, source_file) AS rank
  FROM j WHERE final_delay_arr IS NOT NULL
)
WHERE rank <= 10
