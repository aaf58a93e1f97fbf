-- Declared unique keys whose values occur in two or more rows.
SELECT 'users' AS table_name, 'user_id' AS key_columns, CAST(user_id AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'users', 'email', email, COUNT(*) FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'blood_tests', 'test_id', CAST(test_id AS VARCHAR), COUNT(*) FROM blood_tests WHERE test_id IS NOT NULL GROUP BY test_id HAVING COUNT(*) > 1
UNION ALL SELECT 'biomarkers', 'biomarker_id', CAST(biomarker_id AS VARCHAR), COUNT(*) FROM biomarkers WHERE biomarker_id IS NOT NULL GROUP BY biomarker_id HAVING COUNT(*) > 1
UNION ALL SELECT 'biomarker_types', 'biomarker_type_id', CAST(biomarker_type_id AS VARCHAR), COUNT(*) FROM biomarker_types WHERE biomarker_type_id IS NOT NULL GROUP BY biomarker_type_id HAVING COUNT(*) > 1
UNION ALL SELECT 'biomarker_types', 'loinc_code', loinc_code, COUNT(*) FROM biomarker_types WHERE loinc_code IS NOT NULL GROUP BY loinc_code HAVING COUNT(*) > 1
UNION ALL SELECT 'biomarker_mappings', 'mapping_id', CAST(mapping_id AS VARCHAR), COUNT(*) FROM biomarker_mappings WHERE mapping_id IS NOT NULL GROUP BY mapping_id HAVING COUNT(*) > 1
UNION ALL SELECT 'biomarker_mappings', 'raw_name,biomarker_type_id', raw_name || ' | ' || CAST(biomarker_type_id AS VARCHAR), COUNT(*)
FROM biomarker_mappings WHERE raw_name IS NOT NULL AND biomarker_type_id IS NOT NULL GROUP BY raw_name, biomarker_type_id HAVING COUNT(*) > 1
