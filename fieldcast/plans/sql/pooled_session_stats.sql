-- Session peer adoption for test rows pooling history and training rows.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance), r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0), g AS (SELECT avg(adopted_within_07_days) AS g07, avg(adopted_within_90_days) AS g90, avg(adopted_within_120_days) AS g120 FROM prior_attendance),
hp AS (SELECT coalesce(strftime(day, '%Y-%m-%d'), 'NaT') || '||' || coalesce(trainers[1], '') AS k, count(adopted_within_07_days) n, coalesce(sum(adopted_within_07_days), 0) s07, coalesce(sum(adopted_within_90_days), 0) s90, coalesce(sum(adopted_within_120_days), 0) s120 FROM p GROUP BY 1),
ht AS (SELECT coalesce(strftime(day, '%Y-%m-%d'), 'NaT') || '||' || coalesce(trainers[1], '') AS k, count(adopted_within_07_days) n, coalesce(sum(adopted_within_07_days), 0) s07, coalesce(sum(adopted_within_90_days), 0) s90, coalesce(sum(adopted_within_120_days), 0) s120 FROM r WHERE split = 'train' GROUP BY 1),
t AS (SELECT r.ID, coalesce(hp.n, 0) + coalesce(ht.n, 0) AS nn, coalesce(ht.n, 0) AS ne,
  coalesce(hp.s07, 0) + coalesce(ht.s07, 0) AS a07, coalesce(hp.s90, 0) + coalesce(ht.s90, 0) AS a90, coalesce(hp.s120, 0) + coalesce(ht.s120, 0) AS a120
  FROM r LEFT JOIN hp ON coalesce(strftime(day, '%Y-%m-%d'), 'NaT') || '||' || coalesce(trainers[1], '') = hp.k LEFT JOIN ht ON coalesce(strftime(day, '%Y-%m-%d'), 'NaT') || '||' || coalesce(trainers[1], '') = ht.k WHERE r.split = 'test')
SELECT ID,
  ((CASE WHEN nn > 0 THEN a07 / nn ELSE g07 END) * nn + g07 * 10) / (nn + 10) AS sess_07_mean, a07::DOUBLE AS sess_07_sum, ne::BIGINT AS sess_07_n_extra,
  ((CASE WHEN nn > 0 THEN a90 / nn ELSE g90 END) * nn + g90 * 10) / (nn + 10) AS sess_90_mean, a90::DOUBLE AS sess_90_sum, ne::BIGINT AS sess_90_n_extra,
  ((CASE WHEN nn > 0 THEN a120 / nn ELSE g120 END) * nn + g120 * 10) / (nn + 10) AS sess_120_mean, a120::DOUBLE AS sess_120_sum, ne::BIGINT AS sess_120_n_extra,
  nn::BIGINT AS sess_n
FROM t CROSS JOIN g
