-- Feed names that differ from the current dimension name beyond case and outer white space.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), st AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM stations)
  QUALIFY row_number() OVER (PARTITION BY ptcar_id ORDER BY file_row DESC) = 1
)
SELECT r.ptcar_no, lower(trim(r.ptcar_lg_nm_nl, e' \t\n\r')) AS feed_name, lower(trim(s.complete_name_in_dutch, e' \t\n\r')) AS dimension_name,
       count(DISTINCT r.record_id)::BIGINT AS rows
FROM recs r JOIN st s ON s.ptcar_id = r.ptcar_no
WHERE r.ptcar_lg_nm_nl IS NOT NULL
  AND lower(trim(r.ptcar_lg_nm_nl, e' \t\n\r')) IS DISTINCT FROM lower(trim(s.complete_name_in_dutch, e' \t\n\r'))
GROUP BY 1, 2, 3
