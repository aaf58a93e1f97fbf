-- Non-NULL references with no parent row.
SELECT DISTINCT * FROM (
  SELECT 'blood_tests' AS child_table, 'user_id' AS child_column, c.test_id AS row_key, c.user_id AS missing_value
  FROM blood_tests c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
  UNION ALL SELECT 'biomarkers', 'test_id', c.biomarker_id, c.test_id FROM biomarkers c
  WHERE c.test_id IS NOT NULL AND c.test_id NOT IN (SELECT test_id FROM blood_tests WHERE test_id IS NOT NULL)
  UNION ALL SELECT 'biomarkers', 'biomarker_type_id', c.biomarker_id, c.biomarker_type_id FROM biomarkers c
  WHERE c.biomarker_type_id IS NOT NULL AND c.biomarker_type_id NOT IN (SELECT biomarker_type_id FROM biomarker_types WHERE biomarker_type_id IS NOT NULL)
  UNION ALL SELECT 'biomarker_mappings', 'biomarker_type_id', c.mapping_id, c.biomarker_type_id FROM biomarker_mappings c
  WHERE c.biomarker_type_id IS NOT NULL AND c.biomarker_type_id NOT IN (SELECT biomarker_type_id FROM biomarker_types WHERE biomarker_type_id IS NOT NULL))
