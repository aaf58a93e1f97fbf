-- Extracted names paired with types listing them as an alias.
WITH n AS (SELECT DISTINCT raw_name FROM extracted_results),
a AS (SELECT DISTINCT biomarker_type_id, unnest(common_aliases) AS alias FROM biomarker_types)
SELECT DISTINCT n.raw_name, a.biomarker_type_id, bt.display_name
FROM n JOIN a ON n.raw_name = a.alias JOIN biomarker_types bt ON bt.biomarker_type_id = a.biomarker_type_id
