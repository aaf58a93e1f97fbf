-- Outcome of each erasure request, first matching request erasing an account.
WITH req AS (SELECT request_id, requested_at, regexp_replace(email, '^\s+|\s+$', '', 'g') AS k FROM erasure_requests),
m AS (SELECT req.request_id, req.requested_at, u.user_id FROM req JOIN users u ON u.email = req.k),
firsts AS (SELECT user_id, arg_min(request_id, (requested_at, request_id)) AS eraser FROM m GROUP BY user_id),
tc AS (SELECT user_id, COUNT(*) AS n FROM blood_tests GROUP BY user_id),
rc AS (SELECT t.user_id, COUNT(DISTINCT b.biomarker_id) AS n FROM biomarkers b JOIN blood_tests t ON b.test_id = t.test_id GROUP BY t.user_id),
er AS (SELECT f.eraser AS request_id, MIN(f.user_id) AS uid, SUM(COALESCE(tc.n, 0)) AS tests_removed,
              SUM(COALESCE(rc.n, 0)) AS results_removed
       FROM firsts f LEFT JOIN tc USING (user_id) LEFT JOIN rc USING (user_id) GROUP BY f.eraser),
anym AS (SELECT request_id, MIN(user_id) AS uid FROM m GROUP BY request_id)
SELECT req.request_id, COALESCE(er.uid, anym.uid) AS user_id,
       CASE WHEN er.uid IS NOT NULL THEN 'erased' WHEN anym.uid IS NOT NULL THEN 'already_erased' ELSE 'no_match' END AS outcome,
       CAST(COALESCE(er.tests_removed, 0) AS BIGINT) AS tests_removed,
       CAST(COALESCE(er.results_removed, 0) AS BIGINT) AS results_removed
FROM req LEFT JOIN er USING (request_id) LEFT JOIN anym USING (request_id)
