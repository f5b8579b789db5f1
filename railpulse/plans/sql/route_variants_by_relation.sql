-- Per relation: journeys, distinct stop sequences and the commonest sequence's share.
WITH recs AS (
  SELECT * FROM stop_events QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), j AS (
  SELECT source_file, datdep, train_no, list(relation ORDER BY record_id)[1] AS relation,
         list(ptcar_no ORDER BY record_id) AS stop_sequence
  FROM recs GROUP BY 1, 2, 3
), r AS (
  SELECT relation, stop_sequence, count(*) AS n FROM j WHERE relation IS NOT NULL GROUP BY 1, 2
)
SELECT relation, sum(n)::BIGINT AS journeys, count(*)::BIGINT AS routes, (max(n) / sum(n))::DOUBLE AS top_share
FROM r GROUP BY 1
