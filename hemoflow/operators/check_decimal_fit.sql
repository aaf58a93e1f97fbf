-- Extracted values that look numeric but do not fit a two-place decimal.
WITH l AS (SELECT DISTINCT line_id, raw_value FROM extracted_results),
r AS (SELECT line_id, raw_value,
             regexp_replace(regexp_replace(raw_value, '^\s+|\s+$', '', 'g'), '^(<=|>=|<|>)\s*', '') AS rest
      FROM l)
SELECT line_id, raw_value,
       CASE WHEN NOT regexp_matches(rest, '^-?[0-9]+(\.[0-9]+)?$') THEN 'unparsable'
            ELSE 'too_large' END AS reason
FROM r
WHERE regexp_matches(rest, '^[0-9.\-]')
  AND (NOT regexp_matches(rest, '^-?[0-9]+(\.[0-9]+)?$')
       OR abs(round(CAST(rest AS DECIMAL(38,10)), 2)) > 99999999.99)
