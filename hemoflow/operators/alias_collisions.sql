-- Aliases listed by two or more types.
WITH a AS (SELECT DISTINCT biomarker_type_id, unnest(common_aliases) AS alias FROM biomarker_types)
SELECT alias, COUNT(*) AS type_count, list_sort(list(biomarker_type_id)) AS type_ids
FROM a WHERE alias IS NOT NULL GROUP BY alias HAVING COUNT(*) >= 2
