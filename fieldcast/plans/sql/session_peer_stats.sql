-- Smoothed same-session peer adoption from the whole history.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance), r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0), g AS (SELECT avg(adopted_within_07_days) AS g07, avg(adopted_within_90_days) AS g90, avg(adopted_within_120_days) AS g120 FROM prior_attendance),
s AS (SELECT coalesce(strftime(day, '%Y-%m-%d'), 'NaT') || '||' || coalesce(trainers[1], '') AS k, count(adopted_within_07_days) n, coalesce(sum(adopted_within_07_days), 0) s07, coalesce(sum(adopted_within_90_days), 0) s90,
  coalesce(sum(adopted_within_120_days), 0) s120, avg(adopted_within_07_days) m07, avg(adopted_within_90_days) m90, avg(adopted_within_120_days) m120 FROM p GROUP BY 1)
SELECT r.ID,
  coalesce((m07 * n + g07 * 10) / (n + 10), g07)::DOUBLE AS sess_07_mean, coalesce(s07, g07)::DOUBLE AS sess_07_sum,
  coalesce((m90 * n + g90 * 10) / (n + 10), g90)::DOUBLE AS sess_90_mean, coalesce(s90, g90)::DOUBLE AS sess_90_sum,
  coalesce((m120 * n + g120 * 10) / (n + 10), g120)::DOUBLE AS sess_120_mean, coalesce(s120, g120)::DOUBLE AS sess_120_sum,
  coalesce(n, 0)::BIGINT AS sess_n
FROM r CROSS JOIN g LEFT JOIN s ON coalesce(strftime(day, '%Y-%m-%d'), 'NaT') || '||' || coalesce(trainers[1], '') = s.k
