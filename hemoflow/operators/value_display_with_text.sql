-- Distinct results whose display falls back to the text when there is no number.
SELECT biomarker_id, test_id, biomarker_type_id,
       CASE WHEN value_numeric IS NULL AND value_text IS NOT NULL THEN value_text
            ELSE COALESCE(value_operator, '') || COALESCE(CAST(value_numeric AS VARCHAR), '') END
         AS value_display,
       value_numeric, value_operator, value_text, unit, flag, created_at
FROM (SELECT DISTINCT * FROM biomarkers)
