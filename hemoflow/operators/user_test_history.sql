-- Every user's live reports numbered newest first.
SELECT user_id, test_id, test_date, lab_name, status,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY test_date DESC, test_id DESC) AS BIGINT)
         AS test_rank
FROM blood_tests WHERE deleted_at IS NULL
