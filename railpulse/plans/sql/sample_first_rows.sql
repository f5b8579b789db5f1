-- The first 50000 distinct stop rows by file, journey number and stop number.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), ids AS (
  SELECT source_file, datdep, train_no,
         row_number() OVER (PARTITION BY source_file
                            ORDER BY try_strptime(datdep, '%d%b%Y') NULLS FIRST, train_no, datdep) - 1 AS journey_id
  FROM (SELECT DISTINCT source_file, datdep, train_no FROM recs)
), s AS (
  SELECT r.record_id, r.source_file, i.journey_id::BIGINT AS journey_id,
         (row_number() OVER (PARTITION BY r.source_file, r.datdep, r.train_no ORDER BY r.record_id) - 1)::INTEGER AS stop_number
  FROM recs r JOIN ids i USING (source_file, datdep, train_no)
)
SELECT * FROM s ORDER BY source_file, journey_id, stop_number LIMIT 50000
