-- Stations of each train's commonest stop sequence at which a journey did not stop.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), journeys AS (
  SELECT source_file, datdep, train_no, list(ptcar_no ORDER BY record_id) AS stops FROM recs GROUP BY ALL
), usual AS (
  SELECT train_no, stops AS usual FROM journeys GROUP BY train_no, stops
  QUALIFY row_number() OVER (PARTITION BY train_no ORDER BY count(*) DESC, len(stops) DESC, stops) = 1
), places AS (
  SELECT train_no, usual, unnest(usual) AS ptcar_no, generate_subscripts(usual, 1) - 1 AS place FROM usual
), last_places AS (
  SELECT train_no, usual, ptcar_no, max(place)::INTEGER AS position FROM places GROUP BY ALL
)
SELECT j.source_file, j.datdep, j.train_no, p.ptcar_no, p.position,
       CASE WHEN list_has_any(usual[p.position + 2:], stops) THEN 'skipped' ELSE 'ended_early' END AS kind
FROM journeys j JOIN last_places p USING (train_no)
WHERE NOT list_contains(stops, p.ptcar_no)
