-- Each user's newest live report, any status.
SELECT user_id, test_id, test_date, lab_name, uploaded_at
FROM blood_tests WHERE deleted_at IS NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY test_date DESC, test_id DESC) = 1
