-- Problems between the submission template and the rows to score: missing, extra and repeated template IDs.
SELECT DISTINCT t.ID, 'missing' AS problem, 1::BIGINT AS count FROM test_attendance t
  WHERE NOT EXISTS (SELECT 1 FROM submission_template s WHERE s.ID = t.ID)
UNION ALL
SELECT DISTINCT s.ID, 'extra', 1::BIGINT FROM submission_template s
  WHERE NOT EXISTS (SELECT 1 FROM test_attendance t WHERE t.ID = s.ID)
UNION ALL
SELECT ID, 'duplicate', count(*)::BIGINT FROM submission_template GROUP BY ID HAVING count(*) > 1
