-- Ten trainers with the highest adoption rate among those with 20 or more records.
SELECT (row_number() OVER (ORDER BY avg(adopted_within_07_days) DESC, trainer))::INT AS rank, trainer, count(*)::BIGINT AS rows, avg(adopted_within_07_days)::DOUBLE AS rate
FROM summary_train WHERE trainer IS NOT NULL GROUP BY trainer HAVING count(*) >= 20 ORDER BY rank LIMIT 10
