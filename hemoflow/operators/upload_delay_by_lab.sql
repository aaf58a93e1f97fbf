-- Per lab delay from draw to upload, in days.
WITH d AS (SELECT lab_name,
                  epoch_us(uploaded_at) / 86400000000.0 - epoch_us(CAST(test_date AS TIMESTAMP)) / 86400000000.0 AS delay
           FROM blood_tests WHERE deleted_at IS NULL AND uploaded_at IS NOT NULL)
SELECT lab_name, COUNT(*) AS test_count, AVG(delay) AS mean_delay_days, MAX(delay) AS max_delay_days,
       COUNT(*) FILTER (WHERE delay > 30) AS late_count
FROM d GROUP BY lab_name
