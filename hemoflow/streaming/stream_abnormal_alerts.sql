-- Visible results flagged exactly high or low.
SELECT b.biomarker_id, u.user_id, u.email, t.test_id, t.test_date, b.biomarker_type_id,
       bt.display_name AS biomarker_name, b.value_numeric, b.value_operator, b.unit, b.flag,
       CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal' ELSE 'Above Normal' END AS result_status
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
WHERE b.flag IN ('Low', 'L', 'High', 'H')
