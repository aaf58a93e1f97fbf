-- Catalog types without a category, their references and whether all were deleted.
WITH r AS (SELECT bt.biomarker_type_id, bt.display_name,
                  (SELECT COUNT(DISTINCT biomarker_id) FROM biomarkers b WHERE b.biomarker_type_id = bt.biomarker_type_id) AS result_refs,
                  (SELECT COUNT(*) FROM biomarker_mappings m WHERE m.biomarker_type_id = bt.biomarker_type_id) AS mapping_refs
           FROM biomarker_types bt WHERE bt.category IS NULL)
SELECT *, NOT EXISTS (SELECT 1 FROM r WHERE result_refs > 0 OR mapping_refs > 0) AS deleted FROM r
