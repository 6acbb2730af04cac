-- Sum, maximum and vocabulary-wide mean of each row's topic TF-IDF weights.
WITH r0 AS (SELECT *, 'train' AS split FROM train_attendance UNION ALL BY NAME SELECT *, 'test' AS split FROM test_attendance), r AS (SELECT *, list_filter(list_transform(string_split(regexp_replace(coalesce(topics_list, ''), '[\[\]''"]', '', 'g'), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS topics FROM r0),
-- Spark MLlib's default English stop-word list, in its own order, with 'part' in place of 'does'.
sw AS (SELECT ['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'part', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'] AS words),
tok AS (SELECT ID, split, list_filter(regexp_extract_all(lower(array_to_string(topics, ' ')), '[\p{L}\p{N}_]{2,}'), lambda x: NOT list_contains(sw.words, x)) AS t FROM r, sw),
tm AS (SELECT ID, split, t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) AS terms FROM tok),
ex AS (SELECT ID, split, unnest(terms) AS term FROM tm),
tf AS (SELECT ID, split, term, count(*) AS tf FROM ex GROUP BY ALL),
v AS (SELECT term, count(*) AS df, sum(tf) AS total FROM tf WHERE split = 'train' GROUP BY term HAVING count(*) >= 2 ORDER BY total DESC, term LIMIT 150),
w AS (SELECT tf.ID, tf.term, tf.tf * (ln((1 + (SELECT count(*) FROM train_attendance)) / (1 + v.df)) + 1) AS w FROM tf JOIN v USING (term)),
wt AS (SELECT ID, term, w / sqrt(sum(w * w) OVER (PARTITION BY ID)) AS weight FROM w),
agg AS (SELECT ID, sum(weight) AS s, max(weight) AS m FROM wt GROUP BY ID)
SELECT r.ID, coalesce(s, 0)::DOUBLE AS tfidf_sum, coalesce(m, 0)::DOUBLE AS tfidf_max, coalesce(s / (SELECT count(*) FROM v), 0)::DOUBLE AS tfidf_mean FROM r LEFT JOIN agg USING (ID)
