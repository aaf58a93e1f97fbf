-- Distinct results of lipid panel types.
SELECT b.biomarker_id, b.test_id, b.biomarker_type_id, bt.display_name, b.value_numeric,
       b.value_text, b.unit, b.flag
FROM (SELECT DISTINCT * FROM biomarkers) b
JOIN biomarker_types bt ON b.biomarker_type_id = bt.biomarker_type_id AND bt.category = 'Lipid Panel'
