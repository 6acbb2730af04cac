-- Ranking metrics of the smoothed group rate on labelled training rows; AUC by brute-force pairs.
WITH g AS (SELECT avg(adopted_within_07_days) AS g07 FROM prior_attendance),
s AS (SELECT group_name, count(adopted_within_07_days) AS n, avg(adopted_within_07_days) m07 FROM prior_attendance WHERE group_name IS NOT NULL GROUP BY group_name),
t AS (SELECT t.ID, t.adopted_within_07_days AS y, coalesce((m07 * n + g07 * 10) / (n + 10), g07) AS p
      FROM train_attendance t CROSS JOIN g LEFT JOIN s ON t.group_name = s.group_name WHERE t.adopted_within_07_days IS NOT NULL),
pairs AS (SELECT avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc FROM t a JOIN t b ON a.y = 1 AND b.y = 0),
d AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS cnt FROM t GROUP BY p),
c AS (SELECT p, pos, sum(pos) OVER (ORDER BY p DESC) AS cpos, sum(cnt) OVER (ORDER BY p DESC) AS ccnt FROM d),
ap AS (SELECT sum(pos / (SELECT sum(pos) FROM d) * cpos / ccnt) AS ap FROM c WHERE pos > 0),
rn AS (SELECT y, row_number() OVER (ORDER BY p DESC, ID) AS k FROM t),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS pp FROM t)
SELECT 'log_loss' AS metric, avg(-(y * ln(greatest(least(p, 1 - 1e-15), 1e-15)) + (1 - y) * ln(1 - greatest(least(p, 1 - 1e-15), 1e-15))))::DOUBLE AS value FROM t
UNION ALL SELECT 'roc_auc', auc FROM pairs
UNION ALL SELECT 'average_precision', ap FROM ap
UNION ALL SELECT 'recall_at_05', (count(*) FILTER (WHERE y = 1 AND k <= ceil(n * 5 / 100.0)))::DOUBLE / nullif(any_value(pp), 0) FROM rn, n
UNION ALL SELECT 'recall_at_10', (count(*) FILTER (WHERE y = 1 AND k <= ceil(n * 10 / 100.0)))::DOUBLE / nullif(any_value(pp), 0) FROM rn, n
UNION ALL SELECT 'recall_at_20', (count(*) FILTER (WHERE y = 1 AND k <= ceil(n * 20 / 100.0)))::DOUBLE / nullif(any_value(pp), 0) FROM rn, n
UNION ALL SELECT 'prevalence', avg(y)::DOUBLE FROM t
