-- Mapping confidences outside zero to one.
SELECT mapping_id, raw_name, confidence_score FROM biomarker_mappings
WHERE confidence_score < 0 OR confidence_score > 1
