-- Text longer than its declared width after trailing spaces are cut.
SELECT DISTINCT * FROM (
  SELECT 'users' AS table_name, 'email' AS column_name, user_id AS row_key, CAST(length(rtrim(email, ' ')) AS INTEGER) AS length FROM users WHERE length(rtrim(email, ' ')) > 255
  UNION ALL SELECT 'users' AS table_name, 'password_hash' AS column_name, user_id AS row_key, CAST(length(rtrim(password_hash, ' ')) AS INTEGER) AS length FROM users WHERE length(rtrim(password_hash, ' ')) > 255
  UNION ALL SELECT 'users' AS table_name, 'first_name' AS column_name, user_id AS row_key, CAST(length(rtrim(first_name, ' ')) AS INTEGER) AS length FROM users WHERE length(rtrim(first_name, ' ')) > 100
  UNION ALL SELECT 'users' AS table_name, 'last_name' AS column_name, user_id AS row_key, CAST(length(rtrim(last_name, ' ')) AS INTEGER) AS length FROM users WHERE length(rtrim(last_name, ' ')) > 100
  UNION ALL SELECT 'users' AS table_name, 'gender' AS column_name, user_id AS row_key, CAST(length(rtrim(gender, ' ')) AS INTEGER) AS length FROM users WHERE length(rtrim(gender, ' ')) > 20
  UNION ALL SELECT 'blood_tests' AS table_name, 'lab_name' AS column_name, test_id AS row_key, CAST(length(rtrim(lab_name, ' ')) AS INTEGER) AS length FROM blood_tests WHERE length(rtrim(lab_name, ' ')) > 200
  UNION ALL SELECT 'blood_tests' AS table_name, 'pdf_filename' AS column_name, test_id AS row_key, CAST(length(rtrim(pdf_filename, ' ')) AS INTEGER) AS length FROM blood_tests WHERE length(rtrim(pdf_filename, ' ')) > 255
  UNION ALL SELECT 'blood_tests' AS table_name, 'pdf_storage_path' AS column_name, test_id AS row_key, CAST(length(rtrim(pdf_storage_path, ' ')) AS INTEGER) AS length FROM blood_tests WHERE length(rtrim(pdf_storage_path, ' ')) > 500
  UNION ALL SELECT 'blood_tests' AS table_name, 'status' AS column_name, test_id AS row_key, CAST(length(rtrim(status, ' ')) AS INTEGER) AS length FROM blood_tests WHERE length(rtrim(status, ' ')) > 20
  UNION ALL SELECT 'biomarker_types' AS table_name, 'loinc_code' AS column_name, biomarker_type_id AS row_key, CAST(length(rtrim(loinc_code, ' ')) AS INTEGER) AS length FROM biomarker_types WHERE length(rtrim(loinc_code, ' ')) > 10
  UNION ALL SELECT 'biomarker_types' AS table_name, 'loinc_long_name' AS column_name, biomarker_type_id AS row_key, CAST(length(rtrim(loinc_long_name, ' ')) AS INTEGER) AS length FROM biomarker_types WHERE length(rtrim(loinc_long_name, ' ')) > 255
  UNION ALL SELECT 'biomarker_types' AS table_name, 'display_name' AS column_name, biomarker_type_id AS row_key, CAST(length(rtrim(display_name, ' ')) AS INTEGER) AS length FROM biomarker_types WHERE length(rtrim(display_name, ' ')) > 100
  UNION ALL SELECT 'biomarker_types' AS table_name, 'category' AS column_name, biomarker_type_id AS row_key, CAST(length(rtrim(category, ' ')) AS INTEGER) AS length FROM biomarker_types WHERE length(rtrim(category, ' ')) > 100
  UNION ALL SELECT 'biomarker_types' AS table_name, 'typical_unit' AS column_name, biomarker_type_id AS row_key, CAST(length(rtrim(typical_unit, ' ')) AS INTEGER) AS length FROM biomarker_types WHERE length(rtrim(typical_unit, ' ')) > 20
  UNION ALL SELECT 'biomarkers' AS table_name, 'value_operator' AS column_name, biomarker_id AS row_key, CAST(length(rtrim(value_operator, ' ')) AS INTEGER) AS length FROM biomarkers WHERE length(rtrim(value_operator, ' ')) > 2
  UNION ALL SELECT 'biomarkers' AS table_name, 'value_text' AS column_name, biomarker_id AS row_key, CAST(length(rtrim(value_text, ' ')) AS INTEGER) AS length FROM biomarkers WHERE length(rtrim(value_text, ' ')) > 100
  UNION ALL SELECT 'biomarkers' AS table_name, 'unit' AS column_name, biomarker_id AS row_key, CAST(length(rtrim(unit, ' ')) AS INTEGER) AS length FROM biomarkers WHERE length(rtrim(unit, ' ')) > 20
  UNION ALL SELECT 'biomarkers' AS table_name, 'flag' AS column_name, biomarker_id AS row_key, CAST(length(rtrim(flag, ' ')) AS INTEGER) AS length FROM biomarkers WHERE length(rtrim(flag, ' ')) > 20
  UNION ALL SELECT 'biomarker_mappings' AS table_name, 'raw_name' AS column_name, mapping_id AS row_key, CAST(length(rtrim(raw_name, ' ')) AS INTEGER) AS length FROM biomarker_mappings WHERE length(rtrim(raw_name, ' ')) > 200
  UNION ALL SELECT 'biomarker_mappings' AS table_name, 'loinc_code' AS column_name, mapping_id AS row_key, CAST(length(rtrim(loinc_code, ' ')) AS INTEGER) AS length FROM biomarker_mappings WHERE length(rtrim(loinc_code, ' ')) > 10)
