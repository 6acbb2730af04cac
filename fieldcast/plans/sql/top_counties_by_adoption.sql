-- Ten counties with the highest adoption rate among those with 50 or more records.
SELECT (row_number() OVER (ORDER BY avg(adopted_within_07_days) DESC, county))::INT AS rank, county, count(*)::BIGINT AS rows, avg(adopted_within_07_days)::DOUBLE AS rate
FROM summary_train WHERE county IS NOT NULL GROUP BY county HAVING count(*) >= 50 ORDER BY rank LIMIT 10
