-- Names and types linked transitively through mappings and aliases.
WITH RECURSIVE link AS (
  SELECT raw_name AS name, biomarker_type_id AS tid FROM biomarker_mappings
  UNION SELECT alias, biomarker_type_id FROM
    (SELECT biomarker_type_id, unnest(common_aliases) AS alias FROM biomarker_types) WHERE alias IS NOT NULL),
e AS (SELECT 'n:' || name AS a, 't:' || tid AS b FROM link UNION SELECT 't:' || tid, 'n:' || name FROM link),
reach(a, b) AS (SELECT a, a FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
comp AS (SELECT a, MIN(TRY_CAST(substr(b, 3) AS BIGINT)) FILTER (WHERE b LIKE 't:%') AS cluster_id,
                COUNT(*) FILTER (WHERE b LIKE 't:%') AS cluster_types,
                COUNT(*) FILTER (WHERE b LIKE 'n:%') AS cluster_names
         FROM reach GROUP BY a)
SELECT substr(a, 3) AS name, cluster_id, cluster_types, cluster_names FROM comp WHERE a LIKE 'n:%'
