-- Fixed fills, per-table medians and the training frequency ratio.
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test),
m AS (SELECT split, median(belong_to_cooperative) c, median(num_trainings_30d) a, median(num_trainings_60d) b6, median(num_total_trainings) t, median(num_repeat_trainings) r, median(num_unique_trainers) u FROM b GROUP BY split)
SELECT ID, b.split, coalesce(gender, 'Unknown') AS gender, coalesce(age, 'Unknown') AS age, coalesce(registration, 'Unknown') AS registration, coalesce(county, 'Unknown') AS county,
  coalesce(subcounty, 'Unknown') AS subcounty, coalesce(ward, 'Unknown') AS ward, coalesce(trainer, 'Unknown') AS trainer,
  coalesce(belong_to_cooperative, c) AS belong_to_cooperative, coalesce(num_trainings_30d, a) AS num_trainings_30d, coalesce(num_trainings_60d, b6) AS num_trainings_60d,
  coalesce(num_total_trainings, t) AS num_total_trainings, coalesce(num_repeat_trainings, r) AS num_repeat_trainings, coalesce(num_unique_trainers, u) AS num_unique_trainers,
  coalesce(days_to_second_training, 999) AS days_to_second_training, coalesce(has_second_training, 0)::INT AS has_second_training,
  coalesce(num_total_trainings, t) / (coalesce(days_to_second_training, 999) + 1) AS training_frequency
FROM b JOIN m ON b.split = m.split
