-- One row per distinct ID, the latest recorded_at winning.
SELECT DISTINCT ON (ID) ID, farmer_name, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS training_day, recorded_at, adopted_within_07_days, adopted_within_90_days, adopted_within_120_days
FROM prior_attendance ORDER BY ID, recorded_at DESC
