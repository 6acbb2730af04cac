-- Five new topics per farmer by the mean shrunk adoption rate after each topic they had.
WITH d AS (SELECT DISTINCT ON (ID) ID, farmer_name, CASE WHEN regexp_matches(training_day, '^\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$') THEN try_strptime(substr(training_day, 1, 10), '%Y-%m-%d')::DATE END AS day, list_distinct(list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS topics, adopted_within_120_days AS y FROM prior_attendance WHERE farmer_name IS NOT NULL AND day IS NOT NULL),
l AS (SELECT ID, farmer_name, day, y, unnest(topics) AS topic FROM d),
r AS (SELECT topic, (coalesce(sum(y), 0) + 10 * (SELECT avg(y) FROM d)) / (count(y) + 10) AS rate FROM l GROUP BY topic),
had AS (SELECT farmer_name, topic AS earlier, min(day) AS since FROM l GROUP BY ALL),
n AS (SELECT earlier, topic, sum(y) AS y, count(y) AS n FROM l JOIN had USING (farmer_name) WHERE since < day AND y IS NOT NULL GROUP BY ALL),
p AS (SELECT a.topic AS earlier, r.topic, (coalesce(y, 0) + 10 * r.rate) / (coalesce(n, 0) + 10) AS rate FROM r a CROSS JOIN r LEFT JOIN n ON n.earlier = a.topic AND n.topic = r.topic),
s AS (SELECT farmer_name, topic, round(avg(rate), 9) AS score FROM had JOIN p USING (earlier) GROUP BY ALL HAVING NOT bool_or(earlier = topic))
SELECT farmer_name, (row_number() OVER w)::INT AS rank, topic, score FROM s WINDOW w AS (PARTITION BY farmer_name ORDER BY score DESC, topic) QUALIFY row_number() OVER w <= 5
