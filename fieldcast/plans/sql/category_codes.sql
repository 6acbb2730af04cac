-- Codes from 0 in code-point order over train and test values; null is the level 'nan'.
WITH v AS (
  SELECT 'gender' AS column_name, coalesce(gender, 'nan') AS value FROM train_attendance UNION SELECT 'gender', coalesce(gender, 'nan') FROM test_attendance
  UNION SELECT 'age', coalesce(age, 'nan') FROM train_attendance UNION SELECT 'age', coalesce(age, 'nan') FROM test_attendance
  UNION SELECT 'registration', coalesce(registration, 'nan') FROM train_attendance UNION SELECT 'registration', coalesce(registration, 'nan') FROM test_attendance
  UNION SELECT 'county', coalesce(county, 'nan') FROM train_attendance UNION SELECT 'county', coalesce(county, 'nan') FROM test_attendance
  UNION SELECT 'subcounty', coalesce(subcounty, 'nan') FROM train_attendance UNION SELECT 'subcounty', coalesce(subcounty, 'nan') FROM test_attendance
  UNION SELECT 'ward', coalesce(ward, 'nan') FROM train_attendance UNION SELECT 'ward', coalesce(ward, 'nan') FROM test_attendance
  UNION SELECT 'group_name', coalesce(group_name, 'nan') FROM train_attendance UNION SELECT 'group_name', coalesce(group_name, 'nan') FROM test_attendance)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code FROM v
