-- Live reports per lab and status.
SELECT lab_name, status, COUNT(*) AS test_count, MIN(uploaded_at) AS oldest_upload,
       MAX(uploaded_at) AS newest_upload, MIN(test_date) AS oldest_draw
FROM blood_tests WHERE deleted_at IS NULL GROUP BY lab_name, status
