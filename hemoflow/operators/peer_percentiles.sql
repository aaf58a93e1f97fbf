-- Newest reading per series and its percentile among peers, by comparing every pair of peers.
WITH r AS (
  SELECT u.user_id, b.biomarker_type_id, u.gender, b.unit, b.value_numeric, t.test_date,
         u.date_of_birth AS born
  FROM (SELECT DISTINCT * FROM biomarkers) b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u.user_id, b.biomarker_type_id
                             ORDER BY t.test_date DESC, t.test_id DESC, b.biomarker_id DESC) = 1),
p AS (
  SELECT *, CAST(floor((year(test_date) - year(born) - CASE WHEN strftime(test_date, '%m%d')
                        < strftime(born, '%m%d') THEN 1 ELSE 0 END) / 10) * 10 AS INT) AS age_group
  FROM r WHERE gender IS NOT NULL AND test_date >= born)
SELECT a.user_id, a.biomarker_type_id, a.gender, a.age_group, a.unit, a.value_numeric,
       count(*) AS peers,
       100.0 * sum(CASE WHEN b.value_numeric < a.value_numeric THEN 1.0
                        WHEN b.value_numeric = a.value_numeric THEN 0.5 ELSE 0 END) / count(*) AS percentile
FROM p a JOIN p b ON a.biomarker_type_id = b.biomarker_type_id AND a.gender = b.gender
  AND a.age_group = b.age_group AND a.unit IS NOT DISTINCT FROM b.unit
GROUP BY ALL
