-- Visible results (live processed report, live account, known type) with details.
SELECT u.user_id, u.email, u.first_name, u.last_name, t.test_id, t.test_date, t.lab_name,
       b.biomarker_type_id, bt.loinc_code, bt.display_name AS biomarker_name, bt.category,
       b.value_numeric, b.value_operator, b.value_text, b.unit, b.flag,
       CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal'
            WHEN b.flag IN ('High', 'H') THEN 'Above Normal'
            ELSE 'Normal' END AS result_status
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
