-- Attendances, farmers and adoptions per parsed day and normalised county (batch equivalent of the stream).
WITH d AS (SELECT DISTINCT ON (ID) *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day FROM prior_attendance)
SELECT day AS training_day, upper(substr(trim(county), 1, 1)) || lower(substr(trim(county), 2)) AS county, count(*)::BIGINT AS attendances,
  count(DISTINCT farmer_name)::BIGINT AS farmers, coalesce(sum(adopted_within_07_days), 0)::BIGINT AS adopted_07
FROM d WHERE day IS NOT NULL GROUP BY 1, 2
