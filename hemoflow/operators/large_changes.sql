-- Readings that moved by half the previous value or more, within one unit.
WITH r AS (
  SELECT u.user_id, b.biomarker_type_id, t.test_date, t.test_id, b.biomarker_id, b.value_numeric, b.unit
  FROM (SELECT DISTINCT * FROM biomarkers) b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL),
s AS (SELECT *, LAG(value_numeric) OVER w AS previous_value, LAG(unit) OVER w AS previous_unit,
             CAST(ROW_NUMBER() OVER (PARTITION BY user_id, biomarker_type_id
                  ORDER BY test_date DESC, test_id DESC, biomarker_id DESC) AS BIGINT) AS test_sequence
      FROM r WINDOW w AS (PARTITION BY user_id, biomarker_type_id ORDER BY test_date, test_id, biomarker_id))
SELECT user_id, biomarker_type_id, test_sequence, test_date, value_numeric, previous_value,
       value_numeric - previous_value AS change_from_previous,
       CAST(value_numeric - previous_value AS DOUBLE) / abs(CAST(previous_value AS DOUBLE)) AS relative_change,
       unit
FROM s
WHERE previous_value IS NOT NULL AND previous_value <> 0 AND unit IS NOT DISTINCT FROM previous_unit
  AND abs(CAST(value_numeric - previous_value AS DOUBLE) / abs(CAST(previous_value AS DOUBLE))) >= 0.5
