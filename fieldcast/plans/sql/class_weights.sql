-- Ratio and balanced class weights per horizon.
WITH l AS (SELECT '07' AS horizon, adopted_within_07_days AS y FROM train_attendance UNION ALL SELECT '90', adopted_within_90_days FROM train_attendance
  UNION ALL SELECT '120', adopted_within_120_days FROM train_attendance),
c AS (SELECT horizon, count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS q FROM l WHERE y IS NOT NULL GROUP BY 1)
SELECT horizon, 0 AS label, q::BIGINT AS rows, 1.0::DOUBLE AS ratio_weight, ((p + q) / nullif(2 * q, 0))::DOUBLE AS balanced_weight FROM c
UNION ALL SELECT horizon, 1, p, q / greatest(p, 1), (p + q) / nullif(2 * p, 0) FROM c
