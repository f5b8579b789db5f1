-- Per file: stops and stops missing real times, delays or names.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
)
SELECT source_file, count(*)::BIGINT AS stops,
       count(*) FILTER (WHERE planned_time_arr IS NOT NULL AND (real_time_arr IS NULL OR delay_arr IS NULL))::BIGINT AS missing_arr,
       count(*) FILTER (WHERE planned_time_dep IS NOT NULL AND (real_time_dep IS NULL OR delay_dep IS NULL))::BIGINT AS missing_dep,
       count(*) FILTER (WHERE ptcar_lg_nm_nl IS NULL OR trim(ptcar_lg_nm_nl, e' \t\n\r') = '')::BIGINT AS missing_name
FROM recs GROUP BY 1
