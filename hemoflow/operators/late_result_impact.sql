-- Every monthly refresh with and without the readings that enter it late.
WITH r AS (
  SELECT t.user_id, b.biomarker_type_id, t.test_date, t.test_id, b.biomarker_id, b.value_numeric, t.uploaded_at,
         greatest(t.uploaded_at, b.created_at) AS arrived
  FROM (SELECT DISTINCT * FROM biomarkers) b
  JOIN blood_tests t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN users u ON t.user_id = u.user_id AND u.deleted_at IS NULL
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL AND t.uploaded_at IS NOT NULL),
e AS (SELECT *, CAST(CASE WHEN date_trunc('month', arrived) = arrived THEN arrived
                          ELSE date_trunc('month', arrived) + INTERVAL 1 MONTH END AS DATE) AS refresh FROM r),
l AS (SELECT *, COALESCE(MIN(refresh) OVER (PARTITION BY user_id, biomarker_type_id
                ORDER BY test_date DESC, test_id DESC, biomarker_id DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < refresh, false) AS late FROM e),
held AS (SELECT m.refresh AS held_at, l.*, l.late AND l.refresh = m.refresh AS new_late
         FROM (SELECT DISTINCT refresh FROM l WHERE late) m JOIN l ON l.refresh <= m.refresh),
with_late AS (SELECT *, LEAD(value_numeric) OVER w AS previous, ROW_NUMBER() OVER w AS place FROM held
  WINDOW w AS (PARTITION BY held_at, user_id, biomarker_type_id ORDER BY test_date DESC, test_id DESC, biomarker_id DESC)),
without AS (SELECT *, LEAD(value_numeric) OVER w AS previous, ROW_NUMBER() OVER w AS place FROM held WHERE NOT new_late
  WINDOW w AS (PARTITION BY held_at, user_id, biomarker_type_id ORDER BY test_date DESC, test_id DESC, biomarker_id DESC)),
changed AS (SELECT a.held_at, COUNT(*) AS changed_rows, COUNT(DISTINCT (a.user_id, a.biomarker_type_id)) AS changed_series
  FROM with_late a JOIN without b USING (held_at, user_id, biomarker_type_id, biomarker_id)
  WHERE a.refresh < a.held_at AND (a.place <> b.place OR a.previous IS DISTINCT FROM b.previous) GROUP BY a.held_at)
SELECT refresh AS refresh_date,
       COUNT(*) FILTER (uploaded_at > refresh - INTERVAL 1 MONTH) AS backdated_readings,
       COUNT(*) FILTER (NOT uploaded_at > refresh - INTERVAL 1 MONTH) AS reprocessed_readings,
       COALESCE(ANY_VALUE(changed_rows), 0) AS changed_rows, COALESCE(ANY_VALUE(changed_series), 0) AS changed_series
FROM l LEFT JOIN changed ON held_at = refresh WHERE late GROUP BY refresh
