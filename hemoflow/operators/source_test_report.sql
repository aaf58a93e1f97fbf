-- The fifteen declared source tests with their failure counts.
WITH r AS (
  SELECT 'users' AS table_name, 'user_id' AS column_name, 'unique' AS test,
         (SELECT COUNT(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'users', 'user_id', 'not_null', (SELECT COUNT(*) FROM users WHERE user_id IS NULL)
  UNION ALL SELECT 'users', 'email', 'unique', (SELECT COUNT(*) FROM (SELECT email FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'users', 'email', 'not_null', (SELECT COUNT(*) FROM users WHERE email IS NULL)
  UNION ALL SELECT 'blood_tests', 'test_id', 'unique', (SELECT COUNT(*) FROM (SELECT test_id FROM blood_tests WHERE test_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'blood_tests', 'test_id', 'not_null', (SELECT COUNT(*) FROM blood_tests WHERE test_id IS NULL)
  UNION ALL SELECT 'blood_tests', 'user_id', 'not_null', (SELECT COUNT(*) FROM blood_tests WHERE user_id IS NULL)
  UNION ALL SELECT 'blood_tests', 'user_id', 'relationships', (SELECT COUNT(*) FROM blood_tests c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
  UNION ALL SELECT 'biomarkers', 'biomarker_id', 'unique', (SELECT COUNT(*) FROM (SELECT biomarker_id FROM biomarkers WHERE biomarker_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'biomarkers', 'biomarker_id', 'not_null', (SELECT COUNT(*) FROM biomarkers WHERE biomarker_id IS NULL)
  UNION ALL SELECT 'biomarkers', 'test_id', 'not_null', (SELECT COUNT(*) FROM biomarkers WHERE test_id IS NULL)
  UNION ALL SELECT 'biomarkers', 'test_id', 'relationships', (SELECT COUNT(*) FROM biomarkers c WHERE c.test_id IS NOT NULL AND c.test_id NOT IN (SELECT test_id FROM blood_tests WHERE test_id IS NOT NULL))
  UNION ALL SELECT 'biomarker_types', 'biomarker_type_id', 'unique', (SELECT COUNT(*) FROM (SELECT biomarker_type_id FROM biomarker_types WHERE biomarker_type_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'biomarker_types', 'biomarker_type_id', 'not_null', (SELECT COUNT(*) FROM biomarker_types WHERE biomarker_type_id IS NULL)
  UNION ALL SELECT 'biomarker_types', 'loinc_code', 'unique', (SELECT COUNT(*) FROM (SELECT loinc_code FROM biomarker_types WHERE loinc_code IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)))
SELECT table_name, column_name, test, failures, failures = 0 AS passed FROM r
