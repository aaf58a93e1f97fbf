-- The trends mart after report changes, newly read lines and erasures.
WITH changed AS (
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
FROM blood_tests t LEFT JOIN w ON t.test_id = w.test_id),
lines AS (
WITH cur AS (SELECT * FROM (SELECT DISTINCT * FROM extracted_results)
             QUALIFY ROW_NUMBER() OVER (PARTITION BY test_id, line_no ORDER BY extracted_at DESC, line_id DESC) = 1),
n AS (SELECT DISTINCT raw_name FROM cur),
c AS (
  SELECT m.raw_name, CASE WHEN m.user_verified THEN 1 ELSE 4 END AS tier, m.confidence_score AS conf, m.biomarker_type_id
  FROM biomarker_mappings m JOIN n ON m.raw_name = n.raw_name
  UNION ALL SELECT n.raw_name, 2, NULL, a.biomarker_type_id FROM n
  JOIN (SELECT biomarker_type_id, unnest(common_aliases) AS alias FROM biomarker_types) a ON a.alias = n.raw_name
  UNION ALL SELECT n.raw_name, 3, NULL, bt.biomarker_type_id FROM n JOIN biomarker_types bt ON bt.display_name = n.raw_name),
best AS (SELECT * FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY raw_name ORDER BY tier, conf DESC NULLS LAST, biomarker_type_id) = 1),
p AS (
  SELECT cur.*, best.biomarker_type_id,
         regexp_replace(raw_value, '^\s+|\s+$', '', 'g') AS v,
         regexp_replace(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '^(<=|>=|<|>)\s*', '') AS rest,
         NULLIF(regexp_replace(raw_unit, '^\s+|\s+$', '', 'g'), '') AS unit,
         NULLIF(regexp_replace(raw_flag, '^\s+|\s+$', '', 'g'), '') AS flag,
         test_id IN (SELECT test_id FROM blood_tests) AS known
  FROM cur LEFT JOIN best ON cur.raw_name = best.raw_name),
q AS (
  SELECT *, COALESCE(regexp_matches(rest, '^-?[0-9]+(\.[0-9]+)?$'), false) AS isnum FROM p),
r AS (
  SELECT *, isnum AND abs(round(TRY_CAST(rest AS DECIMAL(38,10)), 2)) > 99999999.99 AS big FROM q),
s AS (
  SELECT line_id, test_id, line_no, biomarker_type_id,
         CASE WHEN isnum AND NOT big THEN CAST(round(TRY_CAST(rest AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS value_numeric,
         CASE WHEN isnum THEN NULLIF(regexp_extract(v, '^(<=|>=|<|>)', 1), '') END AS value_operator,
         CASE WHEN NOT isnum AND v <> '' THEN v END AS value_text,
         unit, flag,
         CASE WHEN NOT known THEN 'unknown_test' WHEN biomarker_type_id IS NULL THEN 'unknown_name'
              WHEN COALESCE(v, '') = '' THEN 'no_value' WHEN big THEN 'too_large'
              WHEN length(unit) > 20 OR length(flag) > 20 OR (NOT isnum AND length(v) > 100) THEN 'too_long'
              ELSE 'loaded' END AS outcome
  FROM r)
SELECT line_id, test_id, line_no,
       CASE WHEN outcome = 'loaded' THEN (SELECT MAX(biomarker_id) FROM biomarkers)
            + ROW_NUMBER() OVER (PARTITION BY outcome = 'loaded' ORDER BY line_id) END AS biomarker_id,
       biomarker_type_id, value_numeric, value_operator, value_text, unit, flag, outcome
FROM s),
reports AS (
  SELECT test_id, user_id, test_date, deleted_at,
         CASE WHEN status = 'pending' AND test_id IN (SELECT test_id FROM lines WHERE outcome = 'loaded')
              THEN 'processed' ELSE status END AS status FROM changed),
accounts AS (
  SELECT user_id FROM users WHERE deleted_at IS NULL AND (email IS NULL OR email NOT IN (
    SELECT regexp_replace(email, '^\s+|\s+$', '', 'g') FROM erasure_requests WHERE email IS NOT NULL))),
results AS (
  SELECT DISTINCT biomarker_id, test_id, biomarker_type_id, value_numeric, unit, flag FROM biomarkers
  UNION ALL SELECT biomarker_id, test_id, biomarker_type_id, value_numeric, unit, flag FROM lines WHERE outcome = 'loaded'),
r AS (
  SELECT t.user_id, b.biomarker_type_id, bt.display_name AS biomarker_name, bt.loinc_code, bt.category, t.test_date,
         t.test_id, b.biomarker_id, b.value_numeric, b.unit, b.flag,
         CASE WHEN b.flag IN ('Low', 'L') THEN 'Below Normal'
              WHEN b.flag IN ('High', 'H') THEN 'Above Normal' ELSE 'Normal' END AS result_status
  FROM results b
  JOIN reports t ON b.test_id = t.test_id AND t.deleted_at IS NULL AND t.status = 'processed'
  JOIN accounts u ON t.user_id = u.user_id
  JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id
  WHERE b.value_numeric IS NOT NULL)
SELECT user_id, biomarker_type_id, biomarker_name, loinc_code, category, test_date, value_numeric,
       unit, flag, result_status,
       LAG(value_numeric) OVER w AS previous_value,
       value_numeric - LAG(value_numeric) OVER w AS change_from_previous,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id, biomarker_type_id
            ORDER BY test_date DESC, test_id DESC, biomarker_id DESC) AS BIGINT) AS test_sequence
FROM r
WINDOW w AS (PARTITION BY user_id, biomarker_type_id ORDER BY test_date, test_id, biomarker_id)
