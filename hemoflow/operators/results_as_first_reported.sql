-- Each result with the state of its report when it was stored, and the visibility now.
WITH s AS (
  SELECT DISTINCT test_id, status, lab_name, deleted_at, TIMESTAMP '0001-01-01' AS since, 0 AS k
  FROM blood_tests
  UNION ALL
  (SELECT test_id, status, lab_name, deleted_at, changed_at, 1 FROM (SELECT DISTINCT * FROM test_updates)
   QUALIFY row_number() OVER (PARTITION BY test_id, changed_at ORDER BY update_id DESC) = 1)),
v AS (
  SELECT * FROM s WINDOW w AS (PARTITION BY test_id ORDER BY k, since)
  QUALIFY k = 0 OR (status, lab_name, deleted_at) IS DISTINCT FROM (
    lag(status) OVER w, lag(lab_name) OVER w, lag(deleted_at) OVER w)),
n AS (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY k, since) AS version,
         coalesce(status = 'processed' AND deleted_at IS NULL, false) AS visible FROM v)
SELECT b.biomarker_id, b.test_id, b.created_at, n.version, n.status, n.lab_name,
       n.visible AS visible_then, l.visible AS visible_now
FROM (SELECT DISTINCT biomarker_id, test_id, created_at FROM biomarkers
      WHERE test_id IN (SELECT test_id FROM blood_tests)) b
JOIN n ON n.test_id = b.test_id AND n.since <= coalesce(b.created_at, TIMESTAMP '0001-01-01')
JOIN (SELECT test_id, max_by(visible, version) AS visible FROM n GROUP BY 1) l ON l.test_id = b.test_id
QUALIFY row_number() OVER (PARTITION BY b.biomarker_id ORDER BY n.version DESC) = 1
