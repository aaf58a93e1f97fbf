-- Distinct results with the operator-and-number display string.
SELECT biomarker_id, test_id, biomarker_type_id,
       COALESCE(value_operator, '') || COALESCE(CAST(value_numeric AS VARCHAR), '') AS value_display,
       value_numeric, value_operator, value_text, unit, flag, created_at
FROM (SELECT DISTINCT * FROM biomarkers)
