-- Series whose newest numeric visible reading is flagged exactly high or low.
WITH r AS (
  SELECT u.user_id, b.biomarker_type_id, bt.display_name AS biomarker_name, t.test_date, t.test_id,
         b.biomarker_id, b.value_numeric, b.unit, b.flag,
         CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal'
              WHEN b.flag IN ('High', 'H') THEN 'Above Normal' ELSE 'Normal' END AS result_status
  FROM (SELECT DISTINCT * FROM biomarkers) b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL),
s AS (SELECT *, LAG(value_numeric) OVER w AS previous_value,
             ROW_NUMBER() OVER (PARTITION BY user_id, biomarker_type_id
                                ORDER BY test_date DESC, test_id DESC, biomarker_id DESC) AS rn
      FROM r WINDOW w AS (PARTITION BY user_id, biomarker_type_id ORDER BY test_date, test_id, biomarker_id))
SELECT user_id, biomarker_type_id, biomarker_name, test_date, value_numeric, unit, flag,
       result_status, previous_value, value_numeric - previous_value AS change_from_previous
FROM s WHERE rn = 1 AND result_status <> 'Normal'
