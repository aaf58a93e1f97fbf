-- Per lab, type and unit statistics of numeric visible results.
SELECT t.lab_name, b.biomarker_type_id, b.unit, COUNT(*) AS result_count,
       COUNT(DISTINCT u.user_id) AS user_count, CAST(AVG(b.value_numeric) AS DOUBLE) AS avg_value,
       MIN(b.value_numeric) AS min_value, MAX(b.value_numeric) AS max_value,
       SUM(CASE WHEN b.flag IN ('High', 'H', 'Low', 'L') THEN 1 ELSE 0 END) / COUNT(*) AS flagged_share
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
WHERE b.value_numeric IS NOT NULL
GROUP BY t.lab_name, b.biomarker_type_id, b.unit
