-- Whole-history farmer profile joined by exact non-null name.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance), r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0),
f AS (SELECT farmer_name, count(day) n, max(adopted_within_07_days) e07, max(adopted_within_90_days) e90, max(adopted_within_120_days) e120,
  avg(adopted_within_07_days) m07, avg(adopted_within_90_days) m90, avg(adopted_within_120_days) m120, sum(adopted_within_07_days) s07, max(day) last
  FROM p WHERE farmer_name IS NOT NULL GROUP BY 1)
SELECT r.ID, coalesce(n, 0)::BIGINT AS fh_n, coalesce(e07, 0)::DOUBLE AS fh_ever_07, coalesce(e90, 0)::DOUBLE AS fh_ever_90, coalesce(e120, 0)::DOUBLE AS fh_ever_120,
  coalesce(m07, 0)::DOUBLE AS fh_mean_07, coalesce(m90, 0)::DOUBLE AS fh_mean_90, coalesce(m120, 0)::DOUBLE AS fh_mean_120, coalesce(s07, 0)::DOUBLE AS fh_sum_07,
  coalesce(r.day - last, 0)::BIGINT AS fh_days_since, coalesce(ln(1 + greatest(r.day - last, 0)), 0)::DOUBLE AS fh_log_days,
  CASE WHEN coalesce(n, 0) > 0 THEN 1 ELSE 0 END::INT AS fh_has_history
FROM r LEFT JOIN f ON r.farmer_name = f.farmer_name
