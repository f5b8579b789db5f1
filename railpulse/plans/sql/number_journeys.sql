-- Dense per-file journey numbers in service-day, then train-number order.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), j AS (
  SELECT source_file, datdep, train_no, count(*) AS stops FROM recs GROUP BY 1, 2, 3
)
SELECT source_file, datdep, train_no,
       (row_number() OVER (PARTITION BY source_file
                           ORDER BY try_strptime(datdep, '%d%b%Y') NULLS FIRST, train_no, datdep) - 1)::BIGINT AS journey_id,
       stops::BIGINT AS stops
FROM j
