-- Per user, type and unit statistics of numeric visible results.
SELECT u.user_id, b.biomarker_type_id, bt.display_name AS biomarker_name, bt.loinc_code,
       bt.category, b.unit, COUNT(*) AS measurement_count,
       MIN(b.value_numeric) AS min_value, MAX(b.value_numeric) AS max_value,
       CAST(AVG(b.value_numeric) AS DOUBLE) AS avg_value,
       STDDEV_SAMP(b.value_numeric) AS std_deviation,
       MIN(t.test_date) AS first_measurement_date, MAX(t.test_date) AS latest_measurement_date
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
WHERE b.value_numeric IS NOT NULL
GROUP BY ALL
