-- Per farmer group of dated history attendances (copies of an ID once): sessions (day and first trainer),
-- distinct first trainers, and the trainer leading most sessions (alphabetically first on ties) with its share.
WITH p AS (SELECT DISTINCT ID, group_name, trainer, training_day FROM prior_attendance),
d AS (SELECT group_name, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day,
  list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')[1] AS first_trainer
  FROM p),
s AS (SELECT DISTINCT group_name, first_trainer, day FROM d WHERE day IS NOT NULL AND first_trainer IS NOT NULL),
t AS (SELECT group_name, first_trainer, count(*) AS n FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY n DESC, first_trainer) AS rk,
  sum(n) OVER (PARTITION BY group_name) AS total, count(*) OVER (PARTITION BY group_name) AS k FROM t)
SELECT group_name, total::BIGINT AS sessions, k::BIGINT AS trainers, first_trainer AS top_trainer,
  n::BIGINT AS top_trainer_sessions, (n / total)::DOUBLE AS top_trainer_share
FROM r WHERE rk = 1
