-- Per type, unit and draw month statistics of numeric visible results.
SELECT b.biomarker_type_id, b.unit, CAST(date_trunc('month', t.test_date) AS DATE) AS month,
       COUNT(*) AS result_count, COUNT(DISTINCT u.user_id) AS user_count,
       CAST(AVG(b.value_numeric) AS DOUBLE) AS avg_value, STDDEV_SAMP(b.value_numeric) AS std_deviation
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
WHERE b.value_numeric IS NOT NULL
GROUP BY ALL
