-- Winning change per existing report.
SELECT test_id, status, lab_name, deleted_at, changed_at, update_id
FROM (SELECT DISTINCT * FROM test_updates) f
WHERE test_id IN (SELECT test_id FROM blood_tests)
QUALIFY ROW_NUMBER() OVER (PARTITION BY test_id ORDER BY changed_at DESC, update_id DESC) = 1
