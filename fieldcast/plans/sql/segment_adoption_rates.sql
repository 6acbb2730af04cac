-- Adoption percentage per non-null gender, age and registration value.
SELECT 'gender' AS segment, gender AS value, count(*)::BIGINT AS rows, (100 * avg(adopted_within_07_days))::DOUBLE AS adoption_pct FROM summary_train WHERE gender IS NOT NULL GROUP BY 2
UNION ALL SELECT 'age', age, count(*), 100 * avg(adopted_within_07_days) FROM summary_train WHERE age IS NOT NULL GROUP BY 2
UNION ALL SELECT 'registration', registration, count(*), 100 * avg(adopted_within_07_days) FROM summary_train WHERE registration IS NOT NULL GROUP BY 2
