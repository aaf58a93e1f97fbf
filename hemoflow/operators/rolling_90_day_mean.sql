-- Ninety-day trailing count and mean per numeric reading of a series.
WITH r AS (
  SELECT u.user_id, b.biomarker_type_id, t.test_date, t.test_id, b.biomarker_id, b.value_numeric
  FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL)
SELECT user_id, biomarker_type_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id, biomarker_type_id
            ORDER BY test_date DESC, test_id DESC, biomarker_id DESC) AS BIGINT) AS test_sequence,
       test_date, value_numeric,
       COUNT(*) OVER w AS rolling_count, CAST(AVG(value_numeric) OVER w AS DOUBLE) AS rolling_mean
FROM r
WINDOW w AS (PARTITION BY user_id, biomarker_type_id ORDER BY test_date
             RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
