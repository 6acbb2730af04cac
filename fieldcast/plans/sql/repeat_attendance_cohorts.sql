-- Per month of each named farmer's first dated history day: farmers, and those with a later day within 30, 90, 120 days.
WITH p AS (SELECT DISTINCT ID, farmer_name, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day FROM prior_attendance),
d AS (SELECT DISTINCT farmer_name, day FROM p WHERE day IS NOT NULL AND farmer_name IS NOT NULL),
f AS (SELECT farmer_name, min(day) AS first_day FROM d GROUP BY farmer_name),
s AS (SELECT f.farmer_name, f.first_day, min(d.day) AS second_day FROM f LEFT JOIN d ON d.farmer_name = f.farmer_name AND d.day > f.first_day
  GROUP BY f.farmer_name, f.first_day)
SELECT date_trunc('month', first_day)::DATE AS cohort_month, count(*)::BIGINT AS farmers,
  count(*) FILTER (WHERE second_day - first_day <= 30)::BIGINT AS returned_30,
  count(*) FILTER (WHERE second_day - first_day <= 90)::BIGINT AS returned_90,
  count(*) FILTER (WHERE second_day - first_day <= 120)::BIGINT AS returned_120,
  (count(*) FILTER (WHERE second_day - first_day <= 30) / count(*))::DOUBLE AS return_rate_30,
  (count(*) FILTER (WHERE second_day - first_day <= 90) / count(*))::DOUBLE AS return_rate_90,
  (count(*) FILTER (WHERE second_day - first_day <= 120) / count(*))::DOUBLE AS return_rate_120
FROM s GROUP BY 1
