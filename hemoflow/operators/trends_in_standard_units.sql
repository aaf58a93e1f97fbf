-- Trends over values converted to the catalog's unit; what can't be converted is left out.
WITH c AS (
  SELECT *, lower(replace(from_unit, ' ', '')) AS f, lower(replace(to_unit, ' ', '')) AS g
  FROM unit_conversions
  QUALIFY row_number() OVER (PARTITION BY biomarker_type_id, f, g ORDER BY conversion_id) = 1),
r AS (
  SELECT u.user_id, b.biomarker_type_id, bt.display_name AS biomarker_name, t.test_date, t.test_id,
         b.biomarker_id, bt.typical_unit AS standard_unit,
         CAST(CASE WHEN lower(replace(b.unit, ' ', '')) = lower(replace(bt.typical_unit, ' ', ''))
              THEN b.value_numeric ELSE round(b.value_numeric * c.factor + c.shift, 2) END
              AS DECIMAL(18, 2)) AS standard_value
  FROM (SELECT DISTINCT * FROM biomarkers) b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  LEFT JOIN c ON c.biomarker_type_id = b.biomarker_type_id
    AND c.f = lower(replace(b.unit, ' ', '')) AND c.g = lower(replace(bt.typical_unit, ' ', ''))
  WHERE b.value_numeric IS NOT NULL)
SELECT user_id, biomarker_type_id, biomarker_name, test_date, standard_value, standard_unit,
       lead(standard_value) OVER w AS previous_value,
       standard_value - lead(standard_value) OVER w AS change_from_previous,
       row_number() OVER w AS test_sequence
FROM r WHERE standard_value IS NOT NULL
WINDOW w AS (PARTITION BY user_id, biomarker_type_id
             ORDER BY test_date DESC, test_id DESC, biomarker_id DESC)
