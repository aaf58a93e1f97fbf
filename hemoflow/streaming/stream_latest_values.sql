-- Newest numeric visible reading per user and type.
SELECT u.user_id, b.biomarker_type_id, t.test_id, t.test_date, b.value_numeric, b.unit, b.flag
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
WHERE b.value_numeric IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY u.user_id, b.biomarker_type_id
                           ORDER BY t.test_date DESC, t.test_id DESC, b.biomarker_id DESC) = 1
