-- One catalog type per distinct extracted name, by tier, confidence and id.
WITH n AS (SELECT DISTINCT raw_name FROM extracted_results),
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
SELECT n.raw_name, best.biomarker_type_id, bt.loinc_code,
       CASE best.tier WHEN 1 THEN 'verified_mapping' WHEN 2 THEN 'alias' WHEN 3 THEN 'display_name'
                      WHEN 4 THEN 'mapping' END AS match_kind
FROM n LEFT JOIN best ON n.raw_name = best.raw_name
LEFT JOIN biomarker_types bt ON bt.biomarker_type_id = best.biomarker_type_id
