-- Final per-farmer totals over history rows with repeated IDs ignored (batch equivalent of the stream).
WITH d AS (SELECT DISTINCT ON (ID) *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day FROM prior_attendance)
SELECT farmer_name, count(*)::BIGINT AS events, min(day) AS first_day, max(day) AS last_day, count(adopted_within_07_days)::BIGINT AS adopt_07_events,
  coalesce(sum(adopted_within_07_days), 0)::BIGINT AS adopt_07_sum, (sum(adopted_within_07_days) / nullif(count(adopted_within_07_days), 0))::DOUBLE AS adopt_07_rate
FROM d WHERE farmer_name IS NOT NULL GROUP BY farmer_name
