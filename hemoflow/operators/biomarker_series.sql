-- Charting rows of types 1 and 45.
SELECT u.user_id, u.email, t.test_id, t.test_date, t.lab_name, b.biomarker_type_id,
       bt.loinc_code, bt.display_name, bt.category, b.value_numeric, b.value_operator,
       b.value_text, b.unit, b.flag
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
WHERE b.biomarker_type_id IN (1, 45)
