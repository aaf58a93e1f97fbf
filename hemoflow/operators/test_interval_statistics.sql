-- Draw days and gaps per active user with two or more distinct draw days.
WITH d AS (SELECT DISTINCT t.user_id, t.test_date FROM blood_tests t
           JOIN users u ON u.user_id = t.user_id AND u.deleted_at IS NULL
           WHERE t.deleted_at IS NULL AND t.status = 'processed'),
g AS (SELECT *, test_date - LAG(test_date) OVER (PARTITION BY user_id ORDER BY test_date) AS gap FROM d)
SELECT user_id, COUNT(*) AS draw_days,
       (MAX(test_date) - MIN(test_date)) / (COUNT(*) - 1) AS mean_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days, MIN(test_date) AS first_test_date,
       MAX(test_date) AS last_test_date
FROM g GROUP BY user_id HAVING COUNT(*) >= 2
