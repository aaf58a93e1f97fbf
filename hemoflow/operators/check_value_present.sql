-- Results with neither a number nor a text.
SELECT DISTINCT biomarker_id, test_id, biomarker_type_id FROM biomarkers
WHERE value_numeric IS NULL AND value_text IS NULL
