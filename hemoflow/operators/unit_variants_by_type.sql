-- Unit spellings per type over all distinct results.
WITH r AS (SELECT DISTINCT biomarker_id, biomarker_type_id, unit, value_numeric FROM biomarkers),
g AS (SELECT biomarker_type_id, unit, COUNT(*) AS result_count, COUNT(value_numeric) AS numeric_count
      FROM r GROUP BY ALL)
SELECT g.biomarker_type_id, g.unit, g.result_count, g.numeric_count,
       g.result_count / SUM(g.result_count) OVER (PARTITION BY g.biomarker_type_id) AS share,
       COALESCE(g.unit = bt.typical_unit, false) AS matches_typical
FROM g LEFT JOIN biomarker_types bt ON g.biomarker_type_id = bt.biomarker_type_id
