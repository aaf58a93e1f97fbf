-- Learned mappings for each extracted name.
SELECT m.raw_name, m.mapping_id, m.biomarker_type_id, m.loinc_code, m.confidence_score, m.user_verified
FROM biomarker_mappings m WHERE m.raw_name IN (SELECT raw_name FROM extracted_results)
