-- Feed station ids with no row in the station dimension, with usage counts.
SELECT ptcar_no, count(DISTINCT record_id)::BIGINT AS rows,
       count(DISTINCT (source_file, datdep, train_no))::BIGINT AS journeys,
       count(DISTINCT source_file)::BIGINT AS batches
FROM stop_events e
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.ptcar_id = e.ptcar_no)
GROUP BY 1
