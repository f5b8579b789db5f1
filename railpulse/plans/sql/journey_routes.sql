-- Each journey's ordered station list and its arrow-joined id and name strings.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT source_file, datdep, train_no,
       list(ptcar_no ORDER BY record_id) AS stop_sequence,
       string_agg(ptcar_no::VARCHAR, '->' ORDER BY record_id) AS route_ids,
       string_agg(coalesce(ptcar_lg_nm_nl, 'None'), '->' ORDER BY record_id) AS route_names
FROM recs
GROUP BY 1, 2, 3
