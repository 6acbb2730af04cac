-- Crossed category text after 'Unknown' fills.
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test)
SELECT ID, coalesce(age, 'Unknown') || '_' || coalesce(gender, 'Unknown') AS age_gender_interaction,
  coalesce(trainer, 'Unknown') || '_' || coalesce(county, 'Unknown') AS trainer_county_interaction FROM b
