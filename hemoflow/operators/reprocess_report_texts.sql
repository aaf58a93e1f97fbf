-- Result lines of the stored texts, and the type chosen for each name.
WITH lines AS (SELECT test_id, unnest(string_split(raw_text, chr(10))) AS line,
                      generate_subscripts(string_split(raw_text, chr(10)), 1) AS line_no
               FROM blood_tests WHERE raw_text IS NOT NULL),
parts AS (SELECT test_id, line_no, regexp_extract(line,
  '(?s)^(\S(?:.*?\S)??) {2,}([0-9]{1,8}\.[0-9]{2}) +(?:([^ ]+) +)?ref ([0-9]{1,8}(?:\.[0-9]{1,2})?)-([0-9]{1,8}(?:\.[0-9]{1,2})?)\z',
  ['name', 'value', 'unit', 'low', 'high']) AS p FROM lines),
n AS (SELECT DISTINCT p.name AS raw_name FROM parts WHERE p.name <> ''),
c AS (
  SELECT m.raw_name, CASE WHEN m.user_verified THEN 1 ELSE 4 END AS tier, m.confidence_score AS conf, m.biomarker_type_id
  FROM biomarker_mappings m JOIN n ON m.raw_name = n.raw_name
  UNION ALL
  SELECT n.raw_name, 2, NULL, a.biomarker_type_id FROM n
  JOIN (SELECT biomarker_type_id, unnest(common_aliases) AS alias FROM biomarker_types) a ON a.alias = n.raw_name
  UNION ALL
  SELECT n.raw_name, 3, NULL, bt.biomarker_type_id FROM n JOIN biomarker_types bt ON bt.display_name = n.raw_name),
best AS (SELECT * FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY raw_name
         ORDER BY tier, conf DESC NULLS LAST, biomarker_type_id) = 1)
SELECT test_id, CAST(line_no AS INTEGER) AS line_no, p.name AS raw_name, CAST(p.value AS DECIMAL(10,2)) AS value_numeric,
       NULLIF(p.unit, '') AS unit, CAST(p.low AS DECIMAL(10,2)) AS ref_low, CAST(p.high AS DECIMAL(10,2)) AS ref_high,
       best.biomarker_type_id,
       CASE best.tier WHEN 1 THEN 'verified_mapping' WHEN 2 THEN 'alias' WHEN 3 THEN 'display_name'
                      WHEN 4 THEN 'mapping' END AS match_kind
FROM parts LEFT JOIN best ON best.raw_name = p.name WHERE p.name <> ''
