-- Smoothed topic rates per row; unseen topics count at the overall mean.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance), r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0), g AS (SELECT avg(adopted_within_07_days) AS g07, avg(adopted_within_90_days) AS g90, avg(adopted_within_120_days) AS g120 FROM prior_attendance),
ex AS (SELECT unnest(topics) AS t, adopted_within_07_days l07, adopted_within_90_days l90, adopted_within_120_days l120 FROM p),
s AS (SELECT t, (avg(l07) * count(l07) + g07 * 10) / (count(l07) + 10) AS r07, (avg(l90) * count(l90) + g90 * 10) / (count(l90) + 10) AS r90,
  (avg(l120) * count(l120) + g120 * 10) / (count(l120) + 10) AS r120 FROM ex CROSS JOIN g GROUP BY t, g07, g90, g120),
rx AS (SELECT ID, unnest(topics) AS t, generate_subscripts(topics, 1) AS pos FROM r),
j AS (SELECT rx.ID, coalesce(r07, g07) r07, coalesce(r90, g90) r90, coalesce(r120, g120) r120 FROM rx CROSS JOIN g LEFT JOIN s ON rx.t = s.t),
agg AS (SELECT ID, avg(r07) a07, max(r07) x07, stddev_pop(r07) d07, avg(r90) a90, max(r90) x90, stddev_pop(r90) d90, avg(r120) a120, max(r120) x120, stddev_pop(r120) d120 FROM j GROUP BY ID)
SELECT r.ID,
  CASE WHEN len(topics) = 0 THEN g07 ELSE a07 END::DOUBLE AS topic_07_rate, CASE WHEN len(topics) = 0 THEN g07 ELSE x07 END::DOUBLE AS topic_07_max, CASE WHEN len(topics) >= 2 THEN d07 ELSE 0 END::DOUBLE AS topic_07_std,
  CASE WHEN len(topics) = 0 THEN g90 ELSE a90 END::DOUBLE AS topic_90_rate, CASE WHEN len(topics) = 0 THEN g90 ELSE x90 END::DOUBLE AS topic_90_max, CASE WHEN len(topics) >= 2 THEN d90 ELSE 0 END::DOUBLE AS topic_90_std,
  CASE WHEN len(topics) = 0 THEN g120 ELSE a120 END::DOUBLE AS topic_120_rate, CASE WHEN len(topics) = 0 THEN g120 ELSE x120 END::DOUBLE AS topic_120_max, CASE WHEN len(topics) >= 2 THEN d120 ELSE 0 END::DOUBLE AS topic_120_std
FROM r CROSS JOIN g LEFT JOIN agg USING (ID)
