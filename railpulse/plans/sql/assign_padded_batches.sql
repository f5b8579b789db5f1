-- Batches of 256 examples per split: seeded order for train, key order otherwise, longest input first.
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
), vj AS (
  SELECT v.*, i.journey_id FROM valid v JOIN ids i USING (source_file, datdep, train_no)
), keys AS (
  SELECT DISTINCT source_file, journey_id,
         ('0x' || substr(md5(concat_ws('|', '42', 'split', source_file, journey_id::VARCHAR)), 1, 15))::BIGINT AS h
  FROM vj
), ranked AS (
  SELECT source_file, journey_id, row_number() OVER (ORDER BY h, source_file, journey_id) - 1 AS rk,
         count(*) OVER () AS n
  FROM keys
), splits AS (
  SELECT source_file, journey_id,
         CASE WHEN rk < floor(0.7::DOUBLE * n) THEN 'train'
              WHEN rk < floor(0.7::DOUBLE * n) + floor(0.1::DOUBLE * n) THEN 'validation'
              ELSE 'test' END AS split
  FROM ranked
), ex AS (
  SELECT source_file, journey_id, count(*) AS n_stops,
         list(coalesce(delay_arr, 0)::FLOAT ORDER BY record_id) AS delays
  FROM vj GROUP BY 1, 2 HAVING count(*) >= 10
), cuts AS (
  SELECT *, (3 + ('0x' || substr(md5(concat_ws('|', '42', 'cut', source_file, journey_id::VARCHAR)), 1, 15))::BIGINT
             % (n_stops - 8))::INTEGER AS cut
  FROM ex
), pos AS (
  SELECT c.source_file, c.journey_id, s.split, c.cut AS input_stops, c.n_stops - c.cut - 1 AS n_targets,
         CASE WHEN s.split = 'train' THEN
           row_number() OVER (PARTITION BY s.split ORDER BY
             ('0x' || substr(md5(concat_ws('|', '42', 'batch', c.source_file, c.journey_id::VARCHAR)), 1, 15))::BIGINT,
             c.source_file, c.journey_id)
         ELSE row_number() OVER (PARTITION BY s.split ORDER BY c.source_file, c.journey_id) END - 1 AS position
  FROM cuts c JOIN splits s USING (source_file, journey_id)
), b AS (
  SELECT *, position // 256 AS batch_no FROM pos
), w AS (
  SELECT *, row_number() OVER (PARTITION BY split, batch_no ORDER BY input_stops DESC, position DESC) - 1 AS order_in_batch,
         max(input_stops) OVER (PARTITION BY split, batch_no) AS padded_input,
         max(n_targets) OVER (PARTITION BY split, batch_no) AS padded_target
  FROM b
)
SELECT source_file, journey_id::BIGINT AS journey_id, split, batch_no::BIGINT AS batch_no,
       order_in_batch::INTEGER AS order_in_batch, padded_input::INTEGER AS padded_input,
       padded_target::INTEGER AS padded_target,
       list_transform(range(padded_target), lambda i: i < n_targets) AS target_mask
FROM w
