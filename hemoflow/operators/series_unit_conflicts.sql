-- Series whose numeric visible readings use more than one unit spelling.
WITH r AS (
  SELECT u.user_id, b.biomarker_type_id, b.unit, t.test_date
  FROM (SELECT DISTINCT * FROM biomarkers) b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL)
SELECT user_id, biomarker_type_id, COUNT(DISTINCT COALESCE(unit, '(none)')) AS unit_count,
       list_sort(list(DISTINCT COALESCE(unit, '(none)'))) AS units, COUNT(*) AS readings,
       MIN(test_date) AS first_test_date, MAX(test_date) AS last_test_date
FROM r GROUP BY user_id, biomarker_type_id HAVING COUNT(DISTINCT COALESCE(unit, '(none)')) > 1
