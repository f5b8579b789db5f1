-- Surviving stop rows keyed by (file, per-file journey number over all journeys) with their stop number.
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
         lead(ptcar_no) OVER (PARTITION BY source_file, datdep, train_no ORDER BY record_id) AS next_ptcar_id,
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
), valid AS (
  SELECT l.* FROM legs l SEMI JOIN keep k ON k.source_file = l.source_file AND k.datdep = l.datdep AND k.train_no = l.train_no
), medians AS (
  SELECT source_file, ptcar_no, coalesce(median(delay_arr), 0)::DOUBLE AS median_delay_arr FROM valid GROUP BY 1, 2
), ids AS (
  SELECT source_file, datdep, train_no,
         row_number() OVER (PARTITION BY source_file
                            ORDER BY try_strptime(datdep, '%d%b%Y') NULLS FIRST, train_no, datdep) - 1 AS journey_id
  FROM (SELECT DISTINCT source_file, datdep, train_no FROM recs)
)
SELECT v.record_id, v.source_file, i.journey_id::BIGINT AS journey_id,
       (row_number() OVER (PARTITION BY v.source_file, v.datdep, v.train_no ORDER BY v.record_id) - 1)::INTEGER AS stop_number
FROM valid v JOIN ids i USING (source_file, datdep, train_no)
