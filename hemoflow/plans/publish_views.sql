-- Rows each published view yields.
WITH b AS (SELECT DISTINCT * FROM biomarkers)
SELECT 'stg_users' AS view_name, COUNT(*) AS row_count FROM users WHERE deleted_at IS NULL
UNION ALL SELECT 'stg_blood_tests', COUNT(*) FROM blood_tests WHERE deleted_at IS NULL AND status = 'processed'
UNION ALL SELECT 'stg_biomarkers', COUNT(*) FROM b
UNION ALL SELECT 'stg_biomarker_types', COUNT(*) FROM biomarker_types
UNION ALL SELECT 'int_biomarker_results', COUNT(*) FROM b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
UNION ALL SELECT 'biomarker_trends', COUNT(*) FROM b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
UNION ALL SELECT 'user_latest_tests', COUNT(DISTINCT user_id) FROM blood_tests WHERE deleted_at IS NULL
