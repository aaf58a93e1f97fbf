-- The hundred most recent uploads, NULL times last.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY uploaded_at DESC NULLS LAST, test_id DESC) AS BIGINT)
         AS upload_rank,
       test_id, user_id, uploaded_at, test_date, lab_name, status, deleted_at
FROM blood_tests
ORDER BY uploaded_at DESC NULLS LAST, test_id DESC
LIMIT 100
