-- The type that most coded lines of a name speak for, and what becomes of its mapping.
WITH e AS (SELECT DISTINCT x.line_id, x.raw_name, bt.biomarker_type_id, bt.loinc_code
           FROM extracted_results x JOIN biomarker_types bt ON x.raw_code = bt.loinc_code
           WHERE length(rtrim(x.raw_name, ' ')) <= 200),
v AS (SELECT raw_name, biomarker_type_id, COUNT(*) AS n, SUM(COUNT(*)) OVER (PARTITION BY raw_name) AS total
      FROM e GROUP BY raw_name, biomarker_type_id
      QUALIFY ROW_NUMBER() OVER (PARTITION BY raw_name ORDER BY n DESC, biomarker_type_id) = 1),
j AS (SELECT v.*, m.mapping_id AS known, m.confidence_score,
             CASE WHEN m.mapping_id IS NULL THEN 'inserted' WHEN m.user_verified THEN 'kept' ELSE 'updated' END AS action
      FROM v LEFT JOIN biomarker_mappings m USING (raw_name, biomarker_type_id))
SELECT raw_name, biomarker_type_id,
       COALESCE(known, (SELECT MAX(mapping_id) FROM biomarker_mappings)
                + ROW_NUMBER() OVER (PARTITION BY known IS NULL ORDER BY raw_name)) AS mapping_id,
       CASE WHEN action = 'kept' THEN confidence_score
            ELSE CAST(floor(n * 100.0 / total + 0.5) / 100 AS DECIMAL(3,2)) END AS confidence_score,
       n AS evidence_lines, action
FROM j
