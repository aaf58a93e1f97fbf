-- Numeric visible results with the status a published range gives and the lab's own.
SELECT b.biomarker_id, u.user_id, b.biomarker_type_id, t.test_date, b.value_numeric, b.unit,
       r.range_id,
       CASE WHEN r.range_id IS NULL THEN NULL WHEN b.value_numeric < r.low_value THEN 'Below Normal'
            WHEN b.value_numeric > r.high_value THEN 'Above Normal' ELSE 'Normal' END AS range_status,
       CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal'
            WHEN b.flag IN ('High', 'H') THEN 'Above Normal' ELSE 'Normal' END AS lab_status
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
LEFT JOIN reference_ranges r ON r.range_id = (
  SELECT arg_max(x.range_id, (CASE WHEN x.gender IS NULL THEN 0 ELSE 1 END, x.range_id))
  FROM reference_ranges x
  WHERE x.biomarker_type_id = b.biomarker_type_id AND (x.gender IS NULL OR x.gender = u.gender)
    AND lower(replace(x.unit, ' ', '')) = lower(replace(b.unit, ' ', '')))
WHERE b.value_numeric IS NOT NULL
