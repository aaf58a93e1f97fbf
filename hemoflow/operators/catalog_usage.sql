-- Per catalog type: results, users, mappings and last draw date.
WITH r AS (SELECT DISTINCT biomarker_id, test_id, biomarker_type_id FROM biomarkers),
u AS (SELECT r.biomarker_type_id, COUNT(*) AS result_count, COUNT(DISTINCT t.user_id) AS user_count,
             MAX(t.test_date) AS last_test_date
      FROM r LEFT JOIN blood_tests t ON r.test_id = t.test_id GROUP BY r.biomarker_type_id),
m AS (SELECT biomarker_type_id, COUNT(*) AS mapping_count FROM biomarker_mappings GROUP BY ALL)
SELECT bt.biomarker_type_id, bt.display_name, bt.category, COALESCE(u.result_count, 0) AS result_count,
       COALESCE(u.user_count, 0) AS user_count, COALESCE(m.mapping_count, 0) AS mapping_count,
       u.last_test_date
FROM biomarker_types bt LEFT JOIN u USING (biomarker_type_id) LEFT JOIN m USING (biomarker_type_id)
