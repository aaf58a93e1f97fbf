-- Result operators and flags outside the intended lists, enforced exactly.
SELECT DISTINCT * FROM (
  SELECT biomarker_id, 'value_operator' AS column_name, value_operator AS bad_value FROM biomarkers
  WHERE value_operator IS NOT NULL AND value_operator NOT IN ('<', '>', '<=', '>=')
  UNION ALL SELECT biomarker_id, 'flag', flag FROM biomarkers
  WHERE flag IS NOT NULL AND flag NOT IN ('Low', 'High', 'Normal', 'Abnormal', 'H', 'L'))
