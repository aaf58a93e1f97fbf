-- The catalog without audit columns.
SELECT biomarker_type_id, loinc_code, loinc_long_name, display_name, category, typical_unit,
       common_aliases, description
FROM biomarker_types
