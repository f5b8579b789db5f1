-- Position, declared type and non-null count of every column of the stored feed.
SELECT position::INTEGER AS position, column_name, data_type, non_null::BIGINT AS non_null, rows::BIGINT AS rows FROM (
  SELECT 0 AS position, 'record_id' AS column_name, 'bigint' AS data_type, count(record_id) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 1 AS position, 'source_file' AS column_name, 'string' AS data_type, count(source_file) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 2 AS position, 'datdep' AS column_name, 'string' AS data_type, count(datdep) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 3 AS position, 'train_no' AS column_name, 'bigint' AS data_type, count(train_no) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 4 AS position, 'relation' AS column_name, 'string' AS data_type, count(relation) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 5 AS position, 'train_serv' AS column_name, 'string' AS data_type, count(train_serv) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 6 AS position, 'ptcar_no' AS column_name, 'bigint' AS data_type, count(ptcar_no) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 7 AS position, 'thop1_cod' AS column_name, 'string' AS data_type, count(thop1_cod) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 8 AS position, 'line_no_dep' AS column_name, 'string' AS data_type, count(line_no_dep) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 9 AS position, 'real_time_arr' AS column_name, 'string' AS data_type, count(real_time_arr) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 10 AS position, 'line_no_arr' AS column_name, 'string' AS data_type, count(line_no_arr) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 11 AS position, 'real_time_dep' AS column_name, 'string' AS data_type, count(real_time_dep) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 12 AS position, 'planned_time_arr' AS column_name, 'string' AS data_type, count(planned_time_arr) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 13 AS position, 'planned_time_dep' AS column_name, 'string' AS data_type, count(planned_time_dep) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 14 AS position, 'delay_arr' AS column_name, 'int' AS data_type, count(delay_arr) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 15 AS position, 'delay_dep' AS column_name, 'int' AS data_type, count(delay_dep) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 16 AS position, 'relation_direction' AS column_name, 'string' AS data_type, count(relation_direction) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 17 AS position, 'ptcar_lg_nm_nl' AS column_name, 'string' AS data_type, count(ptcar_lg_nm_nl) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 18 AS position, 'circ_typ' AS column_name, 'string' AS data_type, count(circ_typ) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 19 AS position, 'planned_date_arr' AS column_name, 'string' AS data_type, count(planned_date_arr) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 20 AS position, 'planned_date_dep' AS column_name, 'string' AS data_type, count(planned_date_dep) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 21 AS position, 'real_date_arr' AS column_name, 'string' AS data_type, count(real_date_arr) AS non_null, count(*) AS rows FROM stop_events
  UNION ALL
  SELECT 22 AS position, 'real_date_dep' AS column_name, 'string' AS data_type, count(real_date_dep) AS non_null, count(*) AS rows FROM stop_events
)
