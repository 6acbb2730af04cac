-- Per listed trainer and month of dated history attendances (copies of an ID once): sessions, rows, farmers, adoption.
WITH p AS (SELECT DISTINCT ID, farmer_name, trainer, training_day, adopted_within_07_days AS l07, adopted_within_90_days AS l90,
  adopted_within_120_days AS l120 FROM prior_attendance),
d AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day,
  list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers
  FROM p),
e AS (SELECT unnest(list_distinct(trainers)) AS trainer_name, date_trunc('month', day)::DATE AS month, day, farmer_name, l07, l90, l120
  FROM d WHERE day IS NOT NULL)
SELECT trainer_name AS trainer, month, count(DISTINCT day)::BIGINT AS sessions, count(*)::BIGINT AS attendances,
  count(DISTINCT farmer_name)::BIGINT AS farmers, avg(l07)::DOUBLE AS adoption_rate_07, avg(l90)::DOUBLE AS adoption_rate_90,
  avg(l120)::DOUBLE AS adoption_rate_120
FROM e GROUP BY trainer_name, month
