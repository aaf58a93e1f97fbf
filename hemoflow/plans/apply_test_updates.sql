-- Every report after the change feed: the latest change per report wins.
WITH f AS (SELECT DISTINCT * FROM test_updates),
w AS (SELECT * FROM f WHERE test_id IN (SELECT test_id FROM blood_tests)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY test_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT t.test_id, t.user_id, t.test_date,
       CASE WHEN w.test_id IS NULL THEN t.lab_name ELSE w.lab_name END AS lab_name,
       t.uploaded_at, t.pdf_filename, t.pdf_storage_path, t.raw_text,
       CASE WHEN w.test_id IS NULL THEN t.status ELSE w.status END AS status,
       t.created_at,
       CASE WHEN w.test_id IS NULL THEN t.updated_at ELSE TIMESTAMP '2027-01-10 00:00:00' END AS updated_at,
       CASE WHEN w.test_id IS NULL THEN t.deleted_at ELSE w.deleted_at END AS deleted_at
FROM blood_tests t LEFT JOIN w ON t.test_id = w.test_id
