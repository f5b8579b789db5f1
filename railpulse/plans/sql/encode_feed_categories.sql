-- Per-file sorted-dictionary codes of relation, operator and direction; null is -1.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), d AS (
  SELECT 'relation' AS col, source_file, relation AS value FROM recs WHERE relation IS NOT NULL
  UNION SELECT 'train_serv', source_file, train_serv FROM recs WHERE train_serv IS NOT NULL
  UNION SELECT 'relation_direction', source_file, relation_direction FROM recs WHERE relation_direction IS NOT NULL
), codes AS (
  SELECT col, source_file, value,
         (row_number() OVER (PARTITION BY col, source_file ORDER BY value COLLATE "binary") - 1) AS code
  FROM d
)
SELECT r.record_id, r.source_file,
       coalesce(a.code, -1)::INTEGER AS relation_code,
       coalesce(b.code, -1)::INTEGER AS train_serv_code,
       coalesce(c.code, -1)::INTEGER AS relation_direction_code
FROM recs r
LEFT JOIN codes a ON a.col = 'relation' AND a.source_file = r.source_file AND a.value = r.relation
LEFT JOIN codes b ON b.col = 'train_serv' AND b.source_file = r.source_file AND b.value = r.train_serv
LEFT JOIN codes c ON c.col = 'relation_direction' AND c.source_file = r.source_file AND c.value = r.relation_direction
