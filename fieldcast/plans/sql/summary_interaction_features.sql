-- Calendar parts of the first training date and counter products after per-table median fills.
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test),
m AS (SELECT split, median(num_trainings_30d) a, median(num_trainings_60d) c FROM b GROUP BY split),
f AS (SELECT b.ID, strptime(first_training_date, '%Y-%m-%d')::DATE AS d, coalesce(num_trainings_30d, a) AS n30, coalesce(num_trainings_60d, c) AS n60 FROM b JOIN m ON b.split = m.split)
SELECT ID, month(d)::INT AS train_month, (isodow(d) - 1)::INT AS train_dayofweek, quarter(d)::INT AS train_quarter, dayofyear(d)::INT AS train_dayofyear,
  (CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END)::INT AS train_is_weekend, n30 * n60 AS training_intensity, month(d) * n30 AS training_month_intensity,
  (CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END) * n30 AS weekend_training_effect FROM f
