-- The registry extended with every new stop sequence, numbered in first-seen order after the current maximum.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), j AS (
  SELECT source_file, datdep, train_no, try_strptime(datdep, '%d%b%Y') AS day,
         list(ptcar_no ORDER BY record_id) AS stop_sequence
  FROM recs GROUP BY 1, 2, 3
), firsts AS (
  SELECT stop_sequence, source_file AS first_seen_batch, day, train_no, datdep FROM j
  QUALIFY row_number() OVER (PARTITION BY stop_sequence ORDER BY source_file, day NULLS FIRST, train_no, datdep) = 1
), new_routes AS (
  SELECT f.* FROM firsts f ANTI JOIN route_registry r ON r.stop_sequence = f.stop_sequence
), reg AS (
  SELECT route_id, stop_sequence, first_seen_batch FROM route_registry
  UNION ALL
  SELECT (SELECT coalesce(max(route_id) + 1, 0) FROM route_registry)
         + row_number() OVER (ORDER BY first_seen_batch, day NULLS FIRST, train_no, datdep) - 1,
         stop_sequence, first_seen_batch
  FROM new_routes
)
SELECT route_id::BIGINT AS route_id, stop_sequence, first_seen_batch FROM reg
