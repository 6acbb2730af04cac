-- Per topic of farmers' first training day: farmers, and those with another day within 90 days.
WITH p AS (SELECT farmer_name, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM prior_attendance WHERE farmer_name IS NOT NULL),
f AS (SELECT farmer_name, min(day) AS first_day FROM p GROUP BY farmer_name),
t AS (SELECT DISTINCT p.farmer_name, first_day, unnest(topics) AS topic FROM p JOIN f ON p.farmer_name = f.farmer_name AND p.day = f.first_day),
b AS (SELECT DISTINCT p.farmer_name FROM p JOIN f ON p.farmer_name = f.farmer_name AND p.day > f.first_day AND p.day - f.first_day <= 90)
SELECT topic, count(*)::BIGINT AS farmers, count(b.farmer_name)::BIGINT AS returned, (count(b.farmer_name) / count(*))::DOUBLE AS return_share
FROM t LEFT JOIN b ON t.farmer_name = b.farmer_name GROUP BY topic
