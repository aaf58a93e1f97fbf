-- Flag spellings on visible results with the label the marts give them.
SELECT b.flag,
       CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal'
            WHEN b.flag IN ('High', 'H') THEN 'Above Normal' ELSE 'Normal' END AS result_status,
       COALESCE(b.flag IN ('Low', 'High', 'Normal', 'Abnormal', 'H', 'L'), false) AS intended_code,
       COUNT(*) AS result_count, COUNT(DISTINCT b.biomarker_type_id) AS type_count
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
GROUP BY ALL
