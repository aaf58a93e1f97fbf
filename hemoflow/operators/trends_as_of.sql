-- The trends mart from reports uploaded and results created by 2024-01-01.
WITH r AS (
  SELECT u.user_id, b.biomarker_type_id, bt.display_name AS biomarker_name, bt.loinc_code,
         bt.category, t.test_date, t.test_id, b.biomarker_id, b.value_numeric, b.unit, b.flag,
         CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal'
              WHEN b.flag IN ('High', 'H') THEN 'Above Normal' ELSE 'Normal' END AS result_status
  FROM (SELECT DISTINCT * FROM biomarkers WHERE created_at <= TIMESTAMP '2024-01-01 00:00:00') b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
       AND t.uploaded_at <= TIMESTAMP '2024-01-01 00:00:00'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL)
SELECT user_id, biomarker_type_id, biomarker_name, loinc_code, category, test_date, value_numeric,
       unit, flag, result_status,
       LAG(value_numeric) OVER w AS previous_value,
       value_numeric - LAG(value_numeric) OVER w AS change_from_previous,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id, biomarker_type_id
            ORDER BY test_date DESC, test_id DESC, biomarker_id DESC) AS BIGINT) AS test_sequence
FROM r
WINDOW w AS (PARTITION BY user_id, biomarker_type_id ORDER BY test_date, test_id, biomarker_id)
