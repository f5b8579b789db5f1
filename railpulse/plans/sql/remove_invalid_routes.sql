-- Stop rows of journeys whose route is valid in their file: every stop has coordinates,
-- at least 7 stops, and no negative planned leg on any journey of the route.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), st AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM stations)
  QUALIFY row_number() OVER (PARTITION BY ptcar_id ORDER BY file_row DESC) = 1
), legs AS (
  SELECT r.*, date_diff('second',
           try_strptime(planned_date_dep || ' ' || planned_time_dep, '%d%b%Y %H:%M:%S'),
           lead(try_strptime(planned_date_arr || ' ' || planned_time_arr, '%d%b%Y %H:%M:%S'))
             OVER (PARTITION BY source_file, datdep, train_no ORDER BY record_id)) / 60.0 AS leg,
         (s.latitude IS NULL OR s.longitude IS NULL) AS no_coords
  FROM recs r LEFT JOIN st s ON s.ptcar_id = r.ptcar_no
), j AS (
  SELECT source_file, datdep, train_no, list(ptcar_no ORDER BY record_id) AS stop_sequence,
         count(*) AS stops, min(leg) AS min_leg, bool_or(no_coords) AS no_coords
  FROM legs GROUP BY 1, 2, 3
), bad AS (
  SELECT source_file, stop_sequence FROM j GROUP BY 1, 2
  HAVING max(stops) < 7 OR coalesce(min(min_leg) < 0, false) OR bool_or(no_coords)
), keep AS (
  SELECT j.source_file, j.datdep, j.train_no FROM j
  ANTI JOIN bad ON bad.source_file = j.source_file AND bad.stop_sequence = j.stop_sequence
)
SELECT r.record_id, r.source_file, r.datdep, r.train_no, r.ptcar_no
FROM recs r SEMI JOIN keep k ON k.source_file = r.source_file AND k.datdep = r.datdep AND k.train_no = r.train_no
