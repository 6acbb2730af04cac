-- County, subcounty and ward rates, each smoothed toward the overall mean.
WITH r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0), g AS (SELECT avg(adopted_within_07_days) AS g07, avg(adopted_within_90_days) AS g90, avg(adopted_within_120_days) AS g120 FROM prior_attendance),
c AS (SELECT county AS v, count(adopted_within_07_days) AS n, avg(adopted_within_07_days) m07, avg(adopted_within_90_days) m90, avg(adopted_within_120_days) m120 FROM prior_attendance WHERE county IS NOT NULL GROUP BY 1),
s AS (SELECT subcounty AS v, count(adopted_within_07_days) AS n, avg(adopted_within_07_days) m07, avg(adopted_within_90_days) m90, avg(adopted_within_120_days) m120 FROM prior_attendance WHERE subcounty IS NOT NULL GROUP BY 1),
w AS (SELECT ward AS v, count(adopted_within_07_days) AS n, avg(adopted_within_07_days) m07, avg(adopted_within_90_days) m90, avg(adopted_within_120_days) m120 FROM prior_attendance WHERE ward IS NOT NULL GROUP BY 1)
SELECT r.ID,
  coalesce((c.m07 * c.n + g07 * 10) / (c.n + 10), g07)::DOUBLE AS cnt_07_rate, coalesce((c.m90 * c.n + g90 * 10) / (c.n + 10), g90)::DOUBLE AS cnt_90_rate, coalesce((c.m120 * c.n + g120 * 10) / (c.n + 10), g120)::DOUBLE AS cnt_120_rate,
  coalesce((s.m07 * s.n + g07 * 10) / (s.n + 10), g07)::DOUBLE AS sub_07_rate, coalesce((s.m90 * s.n + g90 * 10) / (s.n + 10), g90)::DOUBLE AS sub_90_rate, coalesce((s.m120 * s.n + g120 * 10) / (s.n + 10), g120)::DOUBLE AS sub_120_rate,
  coalesce((w.m07 * w.n + g07 * 10) / (w.n + 10), g07)::DOUBLE AS wrd_07_rate, coalesce((w.m90 * w.n + g90 * 10) / (w.n + 10), g90)::DOUBLE AS wrd_90_rate, coalesce((w.m120 * w.n + g120 * 10) / (w.n + 10), g120)::DOUBLE AS wrd_120_rate
FROM r CROSS JOIN g LEFT JOIN c ON r.county = c.v LEFT JOIN s ON r.subcounty = s.v LEFT JOIN w ON r.ward = w.v
