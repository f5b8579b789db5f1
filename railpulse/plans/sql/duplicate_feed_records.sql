-- Per file: rows, distinct records, repeats and records whose copies differ.
WITH per_record AS (
  SELECT source_file, record_id, count(*) AS n, count(DISTINCT e) AS variants
  FROM stop_events e GROUP BY 1, 2
)
SELECT source_file, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_records,
       (sum(n) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE variants > 1)::BIGINT AS conflicting_ids
FROM per_record GROUP BY 1
