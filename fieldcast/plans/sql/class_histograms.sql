-- Twenty equal-width bins per counter and class on a shared range; the last bin holds the maximum.
WITH s AS (
  SELECT 'num_trainings_30d' AS c, num_trainings_30d AS x, adopted_within_07_days AS y FROM summary_train
  UNION ALL SELECT 'num_trainings_60d', num_trainings_60d, adopted_within_07_days FROM summary_train
  UNION ALL SELECT 'num_total_trainings', num_total_trainings, adopted_within_07_days FROM summary_train
  UNION ALL SELECT 'num_repeat_trainings', num_repeat_trainings, adopted_within_07_days FROM summary_train
  UNION ALL SELECT 'num_unique_trainers', num_unique_trainers, adopted_within_07_days FROM summary_train
  UNION ALL SELECT 'days_to_second_training', days_to_second_training, adopted_within_07_days FROM summary_train),
rg AS (SELECT c, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM s WHERE x IS NOT NULL GROUP BY c),
e AS (SELECT c, lo, (hi - lo) / 20.0 AS w, hi FROM rg),
grid AS (SELECT e.c, y.y, b.b, e.lo + (b.b - 1) * e.w AS bl, e.lo + b.b * e.w AS bh FROM e, (SELECT DISTINCT adopted_within_07_days AS y FROM summary_train) y, range(1, 21) b(b)),
cnt AS (SELECT grid.c, grid.y, grid.b, count(s.x) AS n FROM grid LEFT JOIN s ON s.c = grid.c AND s.y IS NOT DISTINCT FROM grid.y AND s.x >= grid.bl AND (s.x < grid.bh OR (grid.b = 20 AND s.x <= grid.bh)) GROUP BY ALL)
SELECT grid.c AS column_name, grid.y::INT AS adopted_within_07_days, grid.b::INT AS bin, bl AS bin_low, bh AS bin_high, n::BIGINT AS rows
FROM grid JOIN cnt ON grid.c = cnt.c AND grid.y IS NOT DISTINCT FROM cnt.y AND grid.b = cnt.b
