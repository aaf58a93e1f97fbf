-- Genders and statuses outside their declared lists (NULL passes).
SELECT 'users' AS table_name, 'gender' AS column_name, user_id AS row_key, gender AS bad_value
FROM users WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other', 'Prefer not to say')
UNION ALL
SELECT 'blood_tests', 'status', test_id, status FROM blood_tests
WHERE status IS NOT NULL AND status NOT IN ('pending', 'processed', 'failed', 'archived')
