-- Rows that break a declared rule or refer to a row that does, with the first reason.
WITH
u1 AS (SELECT *, CASE WHEN user_id IS NULL OR email IS NULL OR password_hash IS NULL THEN 'missing'
         WHEN length(rtrim(email, ' ')) > 255
              OR length(rtrim(password_hash, ' ')) > 255
              OR length(rtrim(first_name, ' ')) > 100
              OR length(rtrim(last_name, ' ')) > 100
              OR length(rtrim(gender, ' ')) > 20 THEN 'too_long'
         WHEN gender NOT IN ('Male', 'Female', 'Other', 'Prefer not to say') THEN 'bad_value' END AS own FROM (SELECT DISTINCT * FROM users)),
u2 AS (SELECT *, CASE WHEN own IS NOT NULL THEN own WHEN email IS NOT NULL AND user_id > MIN(user_id) FILTER (own IS NULL)
         OVER (PARTITION BY email) THEN 'duplicate' END AS kept FROM u1),
u AS (SELECT *, kept AS reason FROM u2),
bt1 AS (SELECT *, CASE WHEN biomarker_type_id IS NULL OR display_name IS NULL THEN 'missing'
         WHEN length(rtrim(loinc_code, ' ')) > 10
              OR length(rtrim(loinc_long_name, ' ')) > 255
              OR length(rtrim(display_name, ' ')) > 100
              OR length(rtrim(category, ' ')) > 100
              OR length(rtrim(typical_unit, ' ')) > 20 THEN 'too_long' END AS own FROM (SELECT DISTINCT * FROM biomarker_types)),
bt2 AS (SELECT *, CASE WHEN own IS NOT NULL THEN own WHEN loinc_code IS NOT NULL AND biomarker_type_id > MIN(biomarker_type_id) FILTER (own IS NULL)
         OVER (PARTITION BY loinc_code) THEN 'duplicate' END AS kept FROM bt1),
bt AS (SELECT *, kept AS reason FROM bt2),
t1 AS (SELECT *, CASE WHEN test_id IS NULL OR user_id IS NULL OR test_date IS NULL THEN 'missing'
         WHEN length(rtrim(lab_name, ' ')) > 200
              OR length(rtrim(pdf_filename, ' ')) > 255
              OR length(rtrim(pdf_storage_path, ' ')) > 500
              OR length(rtrim(status, ' ')) > 20 THEN 'too_long'
         WHEN status NOT IN ('pending', 'processed', 'failed', 'archived') THEN 'bad_value' END AS own FROM (SELECT DISTINCT * FROM blood_tests)),
t2 AS (SELECT *, own AS kept FROM t1),
t AS (SELECT *, CASE WHEN kept IS NOT NULL THEN kept WHEN user_id NOT IN (SELECT user_id FROM u WHERE reason IS NULL AND user_id IS NOT NULL) THEN 'no_parent' END AS reason FROM t2),
b1 AS (SELECT *, CASE WHEN biomarker_id IS NULL OR test_id IS NULL OR biomarker_type_id IS NULL THEN 'missing'
         WHEN length(rtrim(value_operator, ' ')) > 2
              OR length(rtrim(value_text, ' ')) > 100
              OR length(rtrim(unit, ' ')) > 20
              OR length(rtrim(flag, ' ')) > 20 THEN 'too_long'
         WHEN value_numeric IS NULL AND value_text IS NULL THEN 'bad_value' END AS own FROM (SELECT DISTINCT * FROM biomarkers)),
b2 AS (SELECT *, own AS kept FROM b1),
b AS (SELECT *, CASE WHEN kept IS NOT NULL THEN kept WHEN test_id NOT IN (SELECT test_id FROM t WHERE reason IS NULL AND test_id IS NOT NULL) THEN 'no_parent' WHEN biomarker_type_id NOT IN (SELECT biomarker_type_id FROM bt WHERE reason IS NULL AND biomarker_type_id IS NOT NULL) THEN 'no_parent' END AS reason FROM b2),
m1 AS (SELECT *, CASE WHEN mapping_id IS NULL OR raw_name IS NULL OR biomarker_type_id IS NULL THEN 'missing'
         WHEN length(rtrim(raw_name, ' ')) > 200
              OR length(rtrim(loinc_code, ' ')) > 10 THEN 'too_long'
         WHEN confidence_score NOT BETWEEN 0 AND 1 THEN 'bad_value' END AS own FROM (SELECT DISTINCT * FROM biomarker_mappings)),
m2 AS (SELECT *, CASE WHEN own IS NOT NULL THEN own WHEN raw_name IS NOT NULL AND biomarker_type_id IS NOT NULL AND mapping_id > MIN(mapping_id) FILTER (own IS NULL)
         OVER (PARTITION BY raw_name, biomarker_type_id) THEN 'duplicate' END AS kept FROM m1),
m AS (SELECT *, CASE WHEN kept IS NOT NULL THEN kept WHEN biomarker_type_id NOT IN (SELECT biomarker_type_id FROM bt WHERE reason IS NULL AND biomarker_type_id IS NOT NULL) THEN 'no_parent' END AS reason FROM m2)
SELECT DISTINCT 'users' AS table_name, user_id AS row_key, reason FROM u WHERE reason IS NOT NULL
UNION ALL SELECT DISTINCT 'biomarker_types' AS table_name, biomarker_type_id AS row_key, reason FROM bt WHERE reason IS NOT NULL
UNION ALL SELECT DISTINCT 'blood_tests' AS table_name, test_id AS row_key, reason FROM t WHERE reason IS NOT NULL
UNION ALL SELECT DISTINCT 'biomarkers' AS table_name, biomarker_id AS row_key, reason FROM b WHERE reason IS NOT NULL
UNION ALL SELECT DISTINCT 'biomarker_mappings' AS table_name, mapping_id AS row_key, reason FROM m WHERE reason IS NOT NULL
