-- Live reports with a later draw of the same user uploaded before them.
WITH t AS (SELECT test_id, user_id, test_date, uploaded_at FROM blood_tests
           WHERE deleted_at IS NULL AND uploaded_at IS NOT NULL)
SELECT r.test_id, r.user_id, r.test_date, r.uploaded_at, COUNT(*) AS newer_before
FROM t r JOIN t s ON s.user_id = r.user_id AND s.test_date > r.test_date AND s.uploaded_at < r.uploaded_at
GROUP BY r.test_id, r.user_id, r.test_date, r.uploaded_at
