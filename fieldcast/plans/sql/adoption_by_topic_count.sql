-- Adoption percentage by raw topic count (commas plus one; null counts 0).
SELECT (CASE WHEN topics_list IS NULL THEN 0 ELSE length(topics_list) - length(replace(topics_list, ',', '')) + 1 END)::INT AS num_topics,
  count(*)::BIGINT AS rows, (100 * avg(adopted_within_07_days))::DOUBLE AS adoption_pct FROM summary_train GROUP BY 1
