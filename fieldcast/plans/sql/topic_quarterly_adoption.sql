-- Per listed topic and quarter of dated history attendances (copies of an ID once): rows, farmers, adoption rates.
WITH p AS (SELECT DISTINCT ID, farmer_name, topics_list, training_day, adopted_within_07_days AS l07, adopted_within_90_days AS l90,
  adopted_within_120_days AS l120 FROM prior_attendance),
d AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day,
  list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics
  FROM p),
e AS (SELECT unnest(list_distinct(topics)) AS topic, date_trunc('quarter', day)::DATE AS quarter, farmer_name, l07, l90, l120
  FROM d WHERE day IS NOT NULL)
SELECT topic, quarter, count(*)::BIGINT AS attendances, count(DISTINCT farmer_name)::BIGINT AS farmers,
  avg(l07)::DOUBLE AS adoption_rate_07, avg(l90)::DOUBLE AS adoption_rate_90, avg(l120)::DOUBLE AS adoption_rate_120
FROM e GROUP BY topic, quarter
