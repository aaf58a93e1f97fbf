-- Mappings whose code differs from the catalog code of their type.
SELECT m.mapping_id, m.raw_name, m.biomarker_type_id, m.loinc_code AS mapping_code, bt.loinc_code AS catalog_code
FROM biomarker_mappings m LEFT JOIN biomarker_types bt ON bt.biomarker_type_id = m.biomarker_type_id
WHERE m.loinc_code IS NOT NULL AND m.loinc_code IS DISTINCT FROM bt.loinc_code
