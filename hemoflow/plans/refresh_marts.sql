-- Rows each mart receives on a full rebuild.
WITH r AS (
  SELECT u.user_id, u.first_name, u.last_name, u.email, b.biomarker_type_id, b.unit,
         b.value_numeric, t.test_id, b.biomarker_id
  FROM (SELECT DISTINCT * FROM biomarkers) b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id)
SELECT 'mart_biomarker_trends' AS mart, COUNT(*) AS row_count FROM r WHERE value_numeric IS NOT NULL
UNION ALL SELECT 'mart_biomarker_statistics', COUNT(*) FROM
  (SELECT DISTINCT user_id, biomarker_type_id, unit FROM r WHERE value_numeric IS NOT NULL)
UNION ALL SELECT 'mart_user_health_summary', COUNT(*) FROM (SELECT DISTINCT user_id FROM r)
