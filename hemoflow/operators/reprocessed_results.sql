-- Results created more than thirty days after their report's upload.
WITH r AS (SELECT DISTINCT biomarker_id, test_id, biomarker_type_id, created_at FROM biomarkers)
SELECT r.biomarker_id, r.test_id, t.user_id, t.lab_name, r.biomarker_type_id, t.uploaded_at,
       r.created_at,
       (epoch_us(r.created_at) - epoch_us(t.uploaded_at)) / 86400000000.0 AS delay_days
FROM r JOIN blood_tests t ON r.test_id = t.test_id
WHERE t.uploaded_at IS NOT NULL
  AND (epoch_us(r.created_at) - epoch_us(t.uploaded_at)) / 86400000000.0 > 30
