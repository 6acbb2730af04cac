-- Shares of every feature's values in the training and the scoring table, and how far the mixes differ.
WITH r AS (SELECT 0 AS s, * FROM train_attendance UNION ALL BY NAME SELECT 1 AS s, * FROM test_attendance),
v AS (SELECT s, 'gender' AS feature, gender::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'age' AS feature, age::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'registration' AS feature, registration::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'belong_to_cooperative' AS feature, belong_to_cooperative::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'has_topic_trained_on' AS feature, has_topic_trained_on::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'county' AS feature, county::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'subcounty' AS feature, subcounty::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'ward' AS feature, ward::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'group_name' AS feature, group_name::VARCHAR AS value FROM r
  UNION ALL SELECT s, 'trainer', unnest(CASE WHEN len(list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) > 0 THEN list_distinct(list_filter(list_transform(string_split(regexp_replace(coalesce(trainer, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) ELSE [NULL] END) FROM r
  UNION ALL SELECT s, 'topics_list', unnest(CASE WHEN len(list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) > 0 THEN list_distinct(list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) ELSE [NULL] END) FROM r),
n AS (SELECT feature, value, count(*) FILTER (s = 0) AS a, count(*) FILTER (s = 1) AS b FROM v GROUP BY ALL),
p AS (SELECT feature, value, coalesce(a / nullif(sum(a) OVER f, 0), 0)::DOUBLE AS train_share, coalesce(b / nullif(sum(b) OVER f, 0), 0)::DOUBLE AS test_share FROM n WINDOW f AS (PARTITION BY feature))
SELECT *, sum(abs(train_share - test_share)) OVER (PARTITION BY feature) / 2 AS drift FROM p
