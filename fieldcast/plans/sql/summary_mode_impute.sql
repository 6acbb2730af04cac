-- Nulls of categories and the cooperative flag replaced by the training mode (smallest on a tie).
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test)
SELECT ID
, coalesce(gender, (SELECT gender FROM summary_train WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)) AS gender
, coalesce(age, (SELECT age FROM summary_train WHERE age IS NOT NULL GROUP BY age ORDER BY count(*) DESC, age LIMIT 1)) AS age
, coalesce(registration, (SELECT registration FROM summary_train WHERE registration IS NOT NULL GROUP BY registration ORDER BY count(*) DESC, registration LIMIT 1)) AS registration
, coalesce(county, (SELECT county FROM summary_train WHERE county IS NOT NULL GROUP BY county ORDER BY count(*) DESC, county LIMIT 1)) AS county
, coalesce(subcounty, (SELECT subcounty FROM summary_train WHERE subcounty IS NOT NULL GROUP BY subcounty ORDER BY count(*) DESC, subcounty LIMIT 1)) AS subcounty
, coalesce(ward, (SELECT ward FROM summary_train WHERE ward IS NOT NULL GROUP BY ward ORDER BY count(*) DESC, ward LIMIT 1)) AS ward
, coalesce(trainer, (SELECT trainer FROM summary_train WHERE trainer IS NOT NULL GROUP BY trainer ORDER BY count(*) DESC, trainer LIMIT 1)) AS trainer
, coalesce(belong_to_cooperative, (SELECT belong_to_cooperative FROM summary_train WHERE belong_to_cooperative IS NOT NULL GROUP BY belong_to_cooperative ORDER BY count(*) DESC, belong_to_cooperative LIMIT 1)) AS belong_to_cooperative
FROM b
