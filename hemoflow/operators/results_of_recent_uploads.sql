-- Results on the hundred most recently uploaded reports.
WITH top AS (SELECT test_id, CAST(ROW_NUMBER() OVER (ORDER BY uploaded_at DESC NULLS LAST, test_id DESC) AS BIGINT) AS upload_rank
             FROM blood_tests ORDER BY uploaded_at DESC NULLS LAST, test_id DESC LIMIT 100)
SELECT top.upload_rank, b.test_id, b.biomarker_id, b.biomarker_type_id, bt.display_name,
       b.value_numeric, b.value_operator, b.value_text, b.unit, b.flag
FROM (SELECT DISTINCT * FROM biomarkers) b JOIN top ON b.test_id = top.test_id
LEFT JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
