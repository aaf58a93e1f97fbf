-- Catalog details for extracted lines with a printed code.
WITH l AS (SELECT DISTINCT line_id, raw_code FROM extracted_results WHERE raw_code IS NOT NULL)
SELECT l.line_id, l.raw_code, bt.biomarker_type_id, bt.display_name, bt.category, bt.typical_unit
FROM l LEFT JOIN biomarker_types bt ON bt.loinc_code = l.raw_code
