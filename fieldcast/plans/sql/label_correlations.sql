-- Correlation of each numeric column with the label, ranked, with strength and direction.
WITH c AS (
SELECT 'belong_to_cooperative' AS column_name, CASE WHEN count(*) FILTER (WHERE belong_to_cooperative IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(belong_to_cooperative::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE belong_to_cooperative IS NOT NULL) > 0 THEN corr(belong_to_cooperative::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_30d' AS column_name, CASE WHEN count(*) FILTER (WHERE num_trainings_30d IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_trainings_30d::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_trainings_30d IS NOT NULL) > 0 THEN corr(num_trainings_30d::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_trainings_60d' AS column_name, CASE WHEN count(*) FILTER (WHERE num_trainings_60d IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_trainings_60d::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_trainings_60d IS NOT NULL) > 0 THEN corr(num_trainings_60d::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_total_trainings' AS column_name, CASE WHEN count(*) FILTER (WHERE num_total_trainings IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_total_trainings::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_total_trainings IS NOT NULL) > 0 THEN corr(num_total_trainings::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_repeat_trainings' AS column_name, CASE WHEN count(*) FILTER (WHERE num_repeat_trainings IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_repeat_trainings::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_repeat_trainings IS NOT NULL) > 0 THEN corr(num_repeat_trainings::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'num_unique_trainers' AS column_name, CASE WHEN count(*) FILTER (WHERE num_unique_trainers IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(num_unique_trainers::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE num_unique_trainers IS NOT NULL) > 0 THEN corr(num_unique_trainers::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'days_to_second_training' AS column_name, CASE WHEN count(*) FILTER (WHERE days_to_second_training IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(days_to_second_training::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE days_to_second_training IS NOT NULL) > 0 THEN corr(days_to_second_training::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
UNION ALL
SELECT 'has_second_training' AS column_name, CASE WHEN count(*) FILTER (WHERE has_second_training IS NOT NULL AND adopted_within_07_days IS NOT NULL) >= 2 AND var_pop(has_second_training::DOUBLE) FILTER (WHERE adopted_within_07_days IS NOT NULL) > 0 AND var_pop(adopted_within_07_days::DOUBLE) FILTER (WHERE has_second_training IS NOT NULL) > 0 THEN corr(has_second_training::DOUBLE, adopted_within_07_days::DOUBLE) END AS corr FROM summary_train
)
SELECT column_name, corr, CASE WHEN corr IS NULL THEN NULL WHEN abs(corr) > 0.3 THEN 'strong' WHEN abs(corr) > 0.1 THEN 'moderate' ELSE 'weak' END AS strength,
  CASE WHEN corr IS NULL THEN NULL WHEN corr > 0 THEN 'positive' ELSE 'negative' END AS direction, (row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name))::INT AS rank FROM c
