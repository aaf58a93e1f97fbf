-- Results repeated on one report under different ids with equal values.
WITH r AS (SELECT DISTINCT biomarker_id, test_id, biomarker_type_id, value_numeric, value_operator,
                  value_text, unit FROM biomarkers)
SELECT test_id, biomarker_type_id, value_numeric, value_operator, value_text, unit,
       COUNT(*) AS result_ids, MIN(biomarker_id) AS first_biomarker_id
FROM r GROUP BY test_id, biomarker_type_id, value_numeric, value_operator, value_text, unit
HAVING COUNT(*) >= 2
