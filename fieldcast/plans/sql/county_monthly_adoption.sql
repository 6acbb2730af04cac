-- Per normalised county and month of dated history attendances (copies of an ID once): rows, farmers, adoption rates.
WITH p AS (SELECT DISTINCT ID, farmer_name, county, adopted_within_07_days AS l07, adopted_within_90_days AS l90,
  adopted_within_120_days AS l120, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day FROM prior_attendance)
SELECT upper(substr(trim(county), 1, 1)) || lower(substr(trim(county), 2)) AS county, date_trunc('month', day)::DATE AS month,
  count(*)::BIGINT AS attendances, count(DISTINCT farmer_name)::BIGINT AS farmers,
  avg(l07)::DOUBLE AS adoption_rate_07, avg(l90)::DOUBLE AS adoption_rate_90, avg(l120)::DOUBLE AS adoption_rate_120
FROM p WHERE day IS NOT NULL GROUP BY 1, 2
