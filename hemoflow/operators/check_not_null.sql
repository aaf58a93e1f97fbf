-- NULLs in required columns, keyed by each table's first column.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'user_id' AS column_name, user_id AS row_key FROM users WHERE user_id IS NULL
  UNION ALL SELECT 'users', 'email', user_id FROM users WHERE email IS NULL
  UNION ALL SELECT 'users', 'password_hash', user_id FROM users WHERE password_hash IS NULL
  UNION ALL SELECT 'blood_tests', 'test_id', test_id FROM blood_tests WHERE test_id IS NULL
  UNION ALL SELECT 'blood_tests', 'user_id', test_id FROM blood_tests WHERE user_id IS NULL
  UNION ALL SELECT 'blood_tests', 'test_date', test_id FROM blood_tests WHERE test_date IS NULL
  UNION ALL SELECT 'biomarker_types', 'biomarker_type_id', biomarker_type_id FROM biomarker_types WHERE biomarker_type_id IS NULL
  UNION ALL SELECT 'biomarker_types', 'display_name', biomarker_type_id FROM biomarker_types WHERE display_name IS NULL
  UNION ALL SELECT 'biomarkers', 'biomarker_id', biomarker_id FROM biomarkers WHERE biomarker_id IS NULL
  UNION ALL SELECT 'biomarkers', 'test_id', biomarker_id FROM biomarkers WHERE test_id IS NULL
  UNION ALL SELECT 'biomarkers', 'biomarker_type_id', biomarker_id FROM biomarkers WHERE biomarker_type_id IS NULL
  UNION ALL SELECT 'biomarker_mappings', 'mapping_id', mapping_id FROM biomarker_mappings WHERE mapping_id IS NULL
  UNION ALL SELECT 'biomarker_mappings', 'raw_name', mapping_id FROM biomarker_mappings WHERE raw_name IS NULL
  UNION ALL SELECT 'biomarker_mappings', 'biomarker_type_id', mapping_id FROM biomarker_mappings WHERE biomarker_type_id IS NULL)
