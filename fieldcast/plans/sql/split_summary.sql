-- Rows, labelled rows, positives and positive rate of the 7-day label per labelled table.
SELECT 'prior' AS split, count(*)::BIGINT AS rows, count(adopted_within_07_days)::BIGINT AS labelled, count(*) FILTER (WHERE adopted_within_07_days = 1)::BIGINT AS positives,
  (count(*) FILTER (WHERE adopted_within_07_days = 1) / nullif(count(adopted_within_07_days), 0))::DOUBLE AS positive_rate FROM prior_attendance
UNION ALL
SELECT 'train', count(*), count(adopted_within_07_days), count(*) FILTER (WHERE adopted_within_07_days = 1),
  count(*) FILTER (WHERE adopted_within_07_days = 1) / nullif(count(adopted_within_07_days), 0) FROM train_attendance
