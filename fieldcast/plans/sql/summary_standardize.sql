-- Counters standardised with training means and population spreads after the fills.
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test),
m AS (SELECT split, median(num_trainings_30d) a, median(num_trainings_60d) c, median(num_total_trainings) t, median(num_repeat_trainings) r, median(num_unique_trainers) u FROM b GROUP BY split),
f AS (SELECT ID, b.split, coalesce(num_trainings_30d, a) x1, coalesce(num_trainings_60d, c) x2, coalesce(num_total_trainings, t) x3, coalesce(num_repeat_trainings, r) x4,
  coalesce(num_unique_trainers, u) x5, coalesce(days_to_second_training, 999) x6 FROM b JOIN m ON b.split = m.split),
s AS (SELECT avg(x1) m1, nullif(stddev_pop(x1), 0) s1, avg(x2) m2, nullif(stddev_pop(x2), 0) s2, avg(x3) m3, nullif(stddev_pop(x3), 0) s3, avg(x4) m4, nullif(stddev_pop(x4), 0) s4,
  avg(x5) m5, nullif(stddev_pop(x5), 0) s5, avg(x6) m6, nullif(stddev_pop(x6), 0) s6 FROM f WHERE split = 'train')
SELECT ID, (x1 - m1) / coalesce(s1, 1) AS num_trainings_30d, (x2 - m2) / coalesce(s2, 1) AS num_trainings_60d, (x3 - m3) / coalesce(s3, 1) AS num_total_trainings,
  (x4 - m4) / coalesce(s4, 1) AS num_repeat_trainings, (x5 - m5) / coalesce(s5, 1) AS num_unique_trainers, (x6 - m6) / coalesce(s6, 1) AS days_to_second_training FROM f, s
