-- Pearson correlation of every ordered pair of nine numeric columns on pairwise-complete rows.
SELECT 'belong_to_cooperative' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'belong_to_cooperative' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'belong_to_cooperative' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'belong_to_cooperative' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'belong_to_cooperative' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'belong_to_cooperative' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'belong_to_cooperative' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'belong_to_cooperative' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'belong_to_cooperative' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'belong_to_cooperative' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND belong_to_cooperative IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, belong_to_cooperative::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'num_trainings_30d' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND num_trainings_30d IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, num_trainings_30d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'num_trainings_60d' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND num_trainings_60d IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, num_trainings_60d::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'num_total_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND num_total_trainings IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, num_total_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'num_repeat_trainings' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND num_repeat_trainings IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, num_repeat_trainings::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'num_unique_trainers' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND num_unique_trainers IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, num_unique_trainers::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'days_to_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND days_to_second_training IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, days_to_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'has_second_training' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND has_second_training IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, has_second_training::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'adopted_within_07_days' AS column_a, 'adopted_within_07_days' AS column_b, CASE WHEN count(*) FILTER (WHERE adopted_within_07_days IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 THEN corr(adopted_within_07_days::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
