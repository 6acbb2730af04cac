-- Smoothed group rates (k = 10) fitted on the history.
WITH r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0), g AS (SELECT avg(adopted_within_07_days) AS g07, avg(adopted_within_90_days) AS g90, avg(adopted_within_120_days) AS g120 FROM prior_attendance),
s AS (SELECT group_name, count(adopted_within_07_days) AS n, avg(adopted_within_07_days) m07, avg(adopted_within_90_days) m90,
  avg(adopted_within_120_days) m120 FROM prior_attendance WHERE group_name IS NOT NULL GROUP BY group_name)
SELECT r.ID, coalesce((m07 * n + g07 * 10) / (n + 10), g07)::DOUBLE AS group_07_rate, coalesce((m90 * n + g90 * 10) / (n + 10), g90)::DOUBLE AS group_90_rate,
  coalesce((m120 * n + g120 * 10) / (n + 10), g120)::DOUBLE AS group_120_rate
FROM r CROSS JOIN g LEFT JOIN s ON r.group_name = s.group_name
