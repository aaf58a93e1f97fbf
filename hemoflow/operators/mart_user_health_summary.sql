-- Per visible user: reports, types, latest draw date and exactly flagged results.
SELECT u.user_id, u.first_name, u.last_name, u.email,
       COUNT(DISTINCT t.test_id) AS total_tests, MAX(t.test_date) AS latest_test_date,
       COUNT(DISTINCT b.biomarker_type_id) AS unique_biomarkers_tracked,
       SUM(CASE WHEN b.flag IN ('High', 'H', 'Low', 'L') THEN 1 ELSE 0 END)::BIGINT
         AS abnormal_results_count
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
GROUP BY u.user_id, u.first_name, u.last_name, u.email
