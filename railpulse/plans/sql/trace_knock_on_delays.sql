-- Calls held up by a late train at the same station, and the first train of each chain of such delays.
WITH RECURSIVE t AS (
  SELECT record_id, source_file || ' ' || datdep || ' ' || train_no AS journey, ptcar_no, delay_arr, delay_dep,
         try_strptime(real_date_dep || ' ' || real_time_dep, '%d%b%Y %H:%M:%S') AS real_dep
  FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), held AS (
  SELECT c.record_id, c.ptcar_no, c.journey, c.real_dep, c.delay_dep - c.delay_arr AS lost_s,
         b.record_id AS blocker_id, b.journey AS blocker_journey, b.real_dep AS blocker_dep
  FROM t c JOIN t b ON b.ptcar_no = c.ptcar_no AND b.journey <> c.journey AND b.delay_dep >= 60
   AND b.real_dep < c.real_dep AND b.real_dep >= c.real_dep - INTERVAL 10 MINUTE
  WHERE c.delay_dep - c.delay_arr >= 60
  QUALIFY row_number() OVER (PARTITION BY c.record_id ORDER BY b.real_dep DESC, b.record_id DESC) = 1
), onward AS (
  SELECT h.record_id, n.record_id AS next_id
  FROM held h JOIN held n ON n.journey = h.blocker_journey AND n.real_dep <= h.blocker_dep
  QUALIFY row_number() OVER (PARTITION BY h.record_id ORDER BY n.real_dep DESC, n.record_id DESC) = 1
), chain AS (
  SELECT record_id, record_id AS at_id, 1 AS links FROM held
  UNION ALL
  SELECT chain.record_id, onward.next_id, links + 1 FROM chain JOIN onward ON onward.record_id = chain.at_id
)
SELECT held.record_id, held.ptcar_no, held.lost_s, held.blocker_id, last.blocker_id AS source_id, ends.links
FROM (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY links DESC) = 1) ends
JOIN held ON held.record_id = ends.record_id JOIN held last ON last.record_id = ends.at_id
