-- Raw names mapped to two or more types.
SELECT raw_name, COUNT(DISTINCT biomarker_type_id) AS type_count,
       list_sort(list_distinct(list(biomarker_type_id))) AS type_ids,
       COUNT(*) FILTER (WHERE user_verified) AS verified_count,
       arg_min(biomarker_type_id, (confidence_score IS NULL, -confidence_score, biomarker_type_id)) AS top_type_id
FROM biomarker_mappings GROUP BY raw_name HAVING COUNT(DISTINCT biomarker_type_id) >= 2
