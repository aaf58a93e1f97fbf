-- Least-squares slope per user, type and unit, in units per year.
WITH r AS (
  SELECT u.user_id, b.biomarker_type_id, b.unit, t.test_date,
         CAST(epoch(t.test_date) / 86400 AS DOUBLE) AS x, CAST(b.value_numeric AS DOUBLE) AS y
  FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL)
SELECT user_id, biomarker_type_id, unit, COUNT(*) AS n,
       REGR_SLOPE(y, x) * 365.25 AS slope_per_year,
       REGR_INTERCEPT(y, x) + REGR_SLOPE(y, x) * MIN(x) AS intercept_value,
       MIN(test_date) AS first_test_date, MAX(test_date) AS last_test_date
FROM r GROUP BY user_id, biomarker_type_id, unit
HAVING COUNT(*) >= 3 AND MIN(test_date) < MAX(test_date)
