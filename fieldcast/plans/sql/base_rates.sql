-- Overall label means and average parsed topic count of the history.
WITH p AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance)
SELECT count(*)::BIGINT AS rows, avg(adopted_within_07_days)::DOUBLE AS g_07, avg(adopted_within_90_days)::DOUBLE AS g_90,
  avg(adopted_within_120_days)::DOUBLE AS g_120, avg(len(topics))::DOUBLE AS avg_topics FROM p
