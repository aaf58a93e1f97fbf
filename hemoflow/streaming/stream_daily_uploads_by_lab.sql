-- Uploaded reports per lab and day of upload.
SELECT CAST(uploaded_at AS DATE) AS upload_day, lab_name, COUNT(*) AS uploads,
       COUNT(*) FILTER (WHERE deleted_at IS NULL) AS live_uploads
FROM blood_tests WHERE uploaded_at IS NOT NULL GROUP BY ALL
