-- Stop number, remaining stops and next stop of every distinct record.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT record_id, source_file, datdep, train_no,
       (row_number() OVER w - 1)::INTEGER AS stop_number,
       (count(*) OVER (PARTITION BY source_file, datdep, train_no) - row_number() OVER w)::INTEGER AS remaining_stops,
       lead(ptcar_no) OVER w AS next_ptcar_id,
       lead(ptcar_lg_nm_nl) OVER w AS next_station_name
FROM recs
WINDOW w AS (PARTITION BY source_file, datdep, train_no ORDER BY record_id)
