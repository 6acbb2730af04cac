-- Unsmoothed training adoption means of trainer and county; unseen values take the overall mean.
WITH b AS (SELECT *, 'train' AS split FROM summary_train UNION ALL BY NAME SELECT *, 'test' AS split FROM summary_test),
t AS (SELECT coalesce(trainer, 'Unknown') k, avg(adopted_within_07_days) m FROM summary_train GROUP BY 1),
c AS (SELECT coalesce(county, 'Unknown') k, avg(adopted_within_07_days) m FROM summary_train GROUP BY 1)
SELECT ID, coalesce(t.m, (SELECT avg(adopted_within_07_days) FROM summary_train))::DOUBLE AS trainer_encoded,
  coalesce(c.m, (SELECT avg(adopted_within_07_days) FROM summary_train))::DOUBLE AS county_encoded
FROM b LEFT JOIN t ON coalesce(b.trainer, 'Unknown') = t.k LEFT JOIN c ON coalesce(b.county, 'Unknown') = c.k
