-- Outcome and standardised values of each counted extracted line.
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
FROM s
