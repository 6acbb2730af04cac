-- Differences of earlier adoption rates, a history flag and history size times topic count.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance), r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0), pairs AS (SELECT r.ID, p.ID AS hid, p.day AS hday, r.day AS rday, p.adopted_within_07_days AS l07, p.adopted_within_90_days AS l90, p.adopted_within_120_days AS l120, p.has_topic_trained_on AS ht FROM r JOIN p ON r.farmer_name IS NOT DISTINCT FROM p.farmer_name AND p.day < r.day),
agg AS (SELECT ID, count(*) AS n, avg(l07) a07, avg(l90) a90, avg(l120) a120 FROM pairs GROUP BY ID)
SELECT r.ID, (coalesce(a90, 0) - coalesce(a07, 0))::DOUBLE AS adopt_consistency, (coalesce(a120, 0) - coalesce(a90, 0))::DOUBLE AS adopt_accel,
  CASE WHEN coalesce(n, 0) > 0 THEN 1 ELSE 0 END::INT AS has_history, (coalesce(n, 0) * len(r.topics))::BIGINT AS num_prior_x_topics
FROM r LEFT JOIN agg USING (ID)
