-- One record per farmer: traits of the first training, counts over all of them.
WITH r AS (SELECT 0 AS k, * FROM prior_attendance UNION ALL BY NAME SELECT 1 AS k, * FROM train_attendance UNION ALL BY NAME SELECT 2 AS k, * FROM test_attendance),
d AS (SELECT DISTINCT ON (k, ID) *, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS trainers, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r WHERE farmer_name IS NOT NULL AND day IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS place, first_value(day) OVER w AS first_day, lead(day) OVER w AS next_day FROM d WINDOW w AS (PARTITION BY farmer_name ORDER BY day, ID, k)),
t AS (SELECT farmer_name, topic, min(day) AS since FROM (SELECT farmer_name, day, unnest(topics) AS topic FROM d) GROUP BY ALL),
again AS (SELECT farmer_name, count(DISTINCT (k, ID)) AS n FROM (SELECT farmer_name, k, ID, day, unnest(topics) AS topic FROM d) JOIN t USING (farmer_name, topic) WHERE since < day GROUP BY ALL),
led AS (SELECT farmer_name, count(DISTINCT name) AS n FROM (SELECT farmer_name, unnest(trainers) AS name FROM d) GROUP BY ALL),
c AS (SELECT farmer_name, count(*) FILTER (day - first_day <= 30) AS n30, count(*) FILTER (day - first_day <= 60) AS n60, count(*) AS n FROM o GROUP BY ALL)
SELECT farmer_name, ID, topics_list, strftime(day, '%Y-%m-%d') AS first_training_date, gender, age, registration, county, subcounty, ward, trainers[1] AS trainer,
  belong_to_cooperative::DOUBLE AS belong_to_cooperative, n30::DOUBLE AS num_trainings_30d, n60::DOUBLE AS num_trainings_60d, c.n::DOUBLE AS num_total_trainings,
  coalesce(again.n, 0)::DOUBLE AS num_repeat_trainings, coalesce(led.n, 0)::DOUBLE AS num_unique_trainers, (next_day - day)::DOUBLE AS days_to_second_training,
  (next_day IS NOT NULL)::INT AS has_second_training, adopted_within_07_days
FROM o JOIN c USING (farmer_name) LEFT JOIN again USING (farmer_name) LEFT JOIN led USING (farmer_name) WHERE place = 1
