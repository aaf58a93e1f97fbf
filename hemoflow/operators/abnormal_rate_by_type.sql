-- Per type, visible results flagged exactly below or above normal.
SELECT b.biomarker_type_id, bt.display_name AS biomarker_name, COUNT(*) AS result_count,
       SUM(CASE WHEN b.flag IN ('Low', 'L') THEN 1 ELSE 0 END)::BIGINT AS below_count,
       SUM(CASE WHEN b.flag IN ('High', 'H') THEN 1 ELSE 0 END)::BIGINT AS above_count,
       SUM(CASE WHEN b.flag IN ('Low', 'L', 'High', 'H') THEN 1 ELSE 0 END) / COUNT(*) AS abnormal_share
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
GROUP BY ALL
