-- Rows per split with earlier farmer history and with a known history session.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance), r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0),
s AS (SELECT coalesce(strftime(day, '%Y-%m-%d'), 'NaT') || '||' || coalesce(trainers[1], '') AS k FROM p GROUP BY 1 HAVING count(adopted_within_07_days) > 0)
SELECT split, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.farmer_name IS NOT DISTINCT FROM r.farmer_name AND p.day < r.day))::BIGINT AS with_history,
  count(*) FILTER (WHERE coalesce(strftime(day, '%Y-%m-%d'), 'NaT') || '||' || coalesce(trainers[1], '') IN (SELECT k FROM s))::BIGINT AS with_session
FROM r GROUP BY split
