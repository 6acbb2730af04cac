-- Running adoption of each farmer over dated history attendances (copies of an ID once), by day then ID.
WITH p AS (SELECT DISTINCT ID, farmer_name, adopted_within_07_days AS l07, adopted_within_90_days AS l90, adopted_within_120_days AS l120,
  CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day FROM prior_attendance),
d AS (SELECT * FROM p WHERE day IS NOT NULL)
SELECT farmer_name, ID, day, count(*) OVER w AS attendance_number,
  sum(coalesce(l07, 0)) OVER w::BIGINT AS cum_adopted_07, count(l07) OVER w AS cum_labelled_07,
  (sum(coalesce(l07, 0)) OVER w / nullif(count(l07) OVER w, 0))::DOUBLE AS cum_rate_07,
  sum(coalesce(l90, 0)) OVER w::BIGINT AS cum_adopted_90, count(l90) OVER w AS cum_labelled_90,
  (sum(coalesce(l90, 0)) OVER w / nullif(count(l90) OVER w, 0))::DOUBLE AS cum_rate_90,
  sum(coalesce(l120, 0)) OVER w::BIGINT AS cum_adopted_120, count(l120) OVER w AS cum_labelled_120,
  (sum(coalesce(l120, 0)) OVER w / nullif(count(l120) OVER w, 0))::DOUBLE AS cum_rate_120
FROM d
WINDOW w AS (PARTITION BY farmer_name ORDER BY day, ID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
