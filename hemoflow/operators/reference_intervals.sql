-- Exact interpolated percentiles per type and unit with 120 or more numeric visible results.
SELECT b.biomarker_type_id, b.unit, COUNT(*) AS n, COUNT(DISTINCT u.user_id) AS users,
       quantile_cont(CAST(b.value_numeric AS DOUBLE), 0.025) AS p025,
       quantile_cont(CAST(b.value_numeric AS DOUBLE), 0.5) AS p500,
       quantile_cont(CAST(b.value_numeric AS DOUBLE), 0.975) AS p975
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
WHERE b.value_numeric IS NOT NULL
GROUP BY b.biomarker_type_id, b.unit HAVING COUNT(*) >= 120
