-- Quick topic counts of both summary tables.
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test)
SELECT ID, split, (CASE WHEN topics_list IS NULL THEN 0 ELSE length(topics_list) - length(replace(topics_list, ',', '')) + 1 END)::INT AS num_topics FROM b
