-- One row per parsed topic of each history row; empty lists give one null row.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance)
SELECT ID, (generate_subscripts(topics, 1) - 1)::INT AS position, unnest(topics) AS topic, adopted_within_07_days, adopted_within_90_days, adopted_within_120_days FROM p WHERE len(topics) > 0
UNION ALL
SELECT ID, NULL::INT AS position, NULL::VARCHAR AS topic, adopted_within_07_days, adopted_within_90_days, adopted_within_120_days FROM p WHERE len(topics) = 0
