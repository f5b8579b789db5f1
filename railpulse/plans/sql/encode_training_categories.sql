-- Per-file sorted-dictionary codes of line numbers, station classes and weekday over surviving stops.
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
         (s.latitude IS NULL OR s.longitude IS NULL) AS no_coords, s.classification_en AS classification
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
), v2 AS (
  SELECT v.*, n.classification_en AS next_classification, dayname(try_strptime(v.datdep, '%d%b%Y')) AS day_of_week
  FROM valid v LEFT JOIN st n ON n.ptcar_id = v.next_ptcar_id
), d AS (
  SELECT 'line_no_dep' AS col, source_file, line_no_dep AS value FROM v2 WHERE line_no_dep IS NOT NULL
  UNION SELECT 'line_no_arr', source_file, line_no_arr FROM v2 WHERE line_no_arr IS NOT NULL
  UNION SELECT 'classification', source_file, classification FROM v2 WHERE classification IS NOT NULL
  UNION SELECT 'next_classification', source_file, next_classification FROM v2 WHERE next_classification IS NOT NULL
  UNION SELECT 'day_of_week', source_file, day_of_week FROM v2 WHERE day_of_week IS NOT NULL
), codes AS (
  SELECT col, source_file, value, row_number() OVER (PARTITION BY col, source_file ORDER BY value COLLATE "binary") - 1 AS code FROM d
)
SELECT v2.record_id,
       coalesce(a.code, -1)::INTEGER AS departure_line_code, coalesce(b.code, -1)::INTEGER AS arrival_line_code,
       coalesce(c.code, -1)::INTEGER AS classification_code, coalesce(e.code, -1)::INTEGER AS next_classification_code,
       coalesce(f.code, -1)::INTEGER AS day_of_week_code
FROM v2
LEFT JOIN codes a ON a.col = 'line_no_dep' AND a.source_file = v2.source_file AND a.value = v2.line_no_dep
LEFT JOIN codes b ON b.col = 'line_no_arr' AND b.source_file = v2.source_file AND b.value = v2.line_no_arr
LEFT JOIN codes c ON c.col = 'classification' AND c.source_file = v2.source_file AND c.value = v2.classification
LEFT JOIN codes e ON e.col = 'next_classification' AND e.source_file = v2.source_file AND e.value = v2.next_classification
LEFT JOIN codes f ON f.col = 'day_of_week' AND f.source_file = v2.source_file AND f.value = v2.day_of_week
