-- Strictly-earlier history per train/test row, by the plain row-by-event join.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance), r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0), pairs AS (SELECT r.ID, p.ID AS hid, p.day AS hday, r.day AS rday, p.adopted_within_07_days AS l07, p.adopted_within_90_days AS l90, p.adopted_within_120_days AS l120, p.has_topic_trained_on AS ht FROM r JOIN p ON r.farmer_name IS NOT DISTINCT FROM p.farmer_name AND p.day < r.day),
agg AS (SELECT ID, count(*) AS n, avg(l07) a07, coalesce(stddev_samp(l07), 0) s07, sum(l07) t07,
  avg(l90) a90, coalesce(stddev_samp(l90), 0) s90, sum(l90) t90, avg(l120) a120, coalesce(stddev_samp(l120), 0) s120,
  sum(l120) t120, avg(ht) aht, min(hday) f, max(hday) l FROM pairs GROUP BY ID)
SELECT r.ID, coalesce(n, 0)::BIGINT AS num_prior, coalesce(a07, 0)::DOUBLE AS prior_adopt_07, coalesce(s07, 0)::DOUBLE AS prior_adopt_07_std,
  coalesce(t07, 0)::BIGINT AS prior_adopt_07_sum, coalesce(a90, 0)::DOUBLE AS prior_adopt_90, coalesce(s90, 0)::DOUBLE AS prior_adopt_90_std,
  coalesce(t90, 0)::BIGINT AS prior_adopt_90_sum, coalesce(a120, 0)::DOUBLE AS prior_adopt_120, coalesce(s120, 0)::DOUBLE AS prior_adopt_120_std,
  coalesce(t120, 0)::BIGINT AS prior_adopt_120_sum, coalesce(aht, 0)::DOUBLE AS prior_has_topic, f AS first_prior_day, l AS last_prior_day
FROM r LEFT JOIN agg USING (ID)
