-- Average ascending rank by total trainings over both summary tables.
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test)
SELECT ID, num_total_trainings, CASE WHEN num_total_trainings IS NOT NULL THEN (rank() OVER (ORDER BY num_total_trainings) + (count(*) OVER (PARTITION BY num_total_trainings) - 1) / 2.0) END::DOUBLE AS avg_rank FROM b
