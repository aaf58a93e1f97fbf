-- States of each report in the order of the changes that made them.
WITH s AS (
  SELECT DISTINCT test_id, status, lab_name, deleted_at, CAST(NULL AS TIMESTAMP) AS valid_from, 0 AS k
  FROM blood_tests
  UNION ALL
  (SELECT test_id, status, lab_name, deleted_at, changed_at, 1 FROM (SELECT DISTINCT * FROM test_updates)
   WHERE test_id IN (SELECT test_id FROM blood_tests)
   QUALIFY row_number() OVER (PARTITION BY test_id, changed_at ORDER BY update_id DESC) = 1)),
v AS (
  SELECT * FROM s
  WINDOW w AS (PARTITION BY test_id ORDER BY k, valid_from NULLS FIRST)
  QUALIFY k = 0 OR (status, lab_name, deleted_at) IS DISTINCT FROM (
    lag(status) OVER w, lag(lab_name) OVER w, lag(deleted_at) OVER w))
SELECT test_id, row_number() OVER w AS version, status, lab_name, deleted_at, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY test_id ORDER BY k, valid_from NULLS FIRST)
