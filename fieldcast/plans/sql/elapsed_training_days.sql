-- Signed days from first training date to training day, times of day included, rounded down; and its log.
WITH r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0),
t AS (SELECT ID, coalesce(floor((epoch_us(CASE WHEN day IS NOT NULL THEN training_day::TIMESTAMP END) - epoch_us(CASE WHEN first_day IS NOT NULL THEN first_training_date::TIMESTAMP END)) / 86400000000), 0) AS d FROM r)
SELECT ID, d::BIGINT AS days_since_first_training, CASE WHEN d > -1 THEN ln(1 + d) END::DOUBLE AS log_days_since_first_training FROM t
