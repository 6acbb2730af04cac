-- Log share of county, subcounty and ward values among training rows.
WITH r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, CASE WHEN regexp_matches(first_training_date, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(first_training_date, 1, 10), '%Y-%m-%d')::DATE END AS first_day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0),
c AS (SELECT county v, ln(1 + count(*) / (SELECT count(county) FROM train_attendance)) f FROM train_attendance WHERE county IS NOT NULL GROUP BY 1),
s AS (SELECT subcounty v, ln(1 + count(*) / (SELECT count(subcounty) FROM train_attendance)) f FROM train_attendance WHERE subcounty IS NOT NULL GROUP BY 1),
w AS (SELECT ward v, ln(1 + count(*) / (SELECT count(ward) FROM train_attendance)) f FROM train_attendance WHERE ward IS NOT NULL GROUP BY 1)
SELECT r.ID, coalesce(c.f, 0)::DOUBLE AS county_freq, coalesce(s.f, 0)::DOUBLE AS subcounty_freq, coalesce(w.f, 0)::DOUBLE AS ward_freq
FROM r LEFT JOIN c ON r.county = c.v LEFT JOIN s ON r.subcounty = s.v LEFT JOIN w ON r.ward = w.v
