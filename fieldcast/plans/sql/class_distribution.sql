-- Rows and percentage per 7-day label class.
SELECT adopted_within_07_days, count(*)::BIGINT AS rows, (100.0 * count(*) / (SELECT count(*) FROM summary_train))::DOUBLE AS pct
FROM summary_train GROUP BY 1
