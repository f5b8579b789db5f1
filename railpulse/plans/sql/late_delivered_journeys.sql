-- Journeys delivered in a file whose month differs from their service month.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), j AS (
  SELECT source_file, datdep, train_no, count(*) AS stops, try_strptime(datdep, '%d%b%Y') AS day
  FROM recs GROUP BY 1, 2, 3
)
SELECT source_file, datdep, train_no, strftime(day, '%Y-%m') AS service_month,
       ((CAST(regexp_extract(source_file, '([0-9]{4})_([0-9]{2})$', 1) AS INTEGER) * 12
         + CAST(regexp_extract(source_file, '([0-9]{4})_([0-9]{2})$', 2) AS INTEGER))
        - (year(day) * 12 + month(day)))::INTEGER AS months_late,
       stops::INTEGER AS stops
FROM j
WHERE (CAST(regexp_extract(source_file, '([0-9]{4})_([0-9]{2})$', 1) AS INTEGER) * 12
       + CAST(regexp_extract(source_file, '([0-9]{4})_([0-9]{2})$', 2) AS INTEGER)) <> (year(day) * 12 + month(day))
