-- Runs of three or more consecutive same-side flagged readings in a series.
WITH r AS (
  SELECT u.user_id, b.biomarker_type_id, t.test_date, t.test_id, b.biomarker_id,
         CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal'
              WHEN b.flag IN ('High', 'H') THEN 'Above Normal' ELSE 'Normal' END AS result_status
  FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL),
s AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, biomarker_type_id
                ORDER BY test_date DESC, test_id DESC, biomarker_id DESC) AS seq FROM r),
i AS (SELECT *, seq - ROW_NUMBER() OVER (PARTITION BY user_id, biomarker_type_id, result_status
                ORDER BY seq) AS island FROM s WHERE result_status <> 'Normal')
SELECT user_id, biomarker_type_id, MAX(seq)::BIGINT AS first_sequence, result_status,
       COUNT(*) AS run_length, MIN(test_date) AS start_date, MAX(test_date) AS end_date
FROM i GROUP BY user_id, biomarker_type_id, result_status, island HAVING COUNT(*) >= 3
