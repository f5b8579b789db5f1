-- Current station attributes of each stop's station and of the next stop's station.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), st AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM stations)
  QUALIFY row_number() OVER (PARTITION BY ptcar_id ORDER BY file_row DESC) = 1
), seq AS (
  SELECT record_id, ptcar_no,
         lead(ptcar_no) OVER (PARTITION BY source_file, datdep, train_no ORDER BY record_id) AS next_ptcar_id
  FROM recs
)
SELECT q.record_id,
       a.classification_en AS classification, a.complete_name_in_dutch AS station_name,
       a.latitude, a.longitude,
       b.classification_en AS next_classification, b.complete_name_in_dutch AS next_station_name,
       b.latitude AS next_latitude, b.longitude AS next_longitude
FROM seq q LEFT JOIN st a ON a.ptcar_id = q.ptcar_no LEFT JOIN st b ON b.ptcar_id = q.next_ptcar_id
