-- Lab name spellings grouped by trimmed, space-collapsed, lower-cased form.
WITH s AS (SELECT lab_name, COUNT(*) AS n,
                  lower(trim(regexp_replace(lab_name, '\s+', ' ', 'g'))) AS canonical_name
           FROM blood_tests WHERE lab_name IS NOT NULL GROUP BY lab_name)
SELECT canonical_name, COUNT(*) AS variant_count, SUM(n)::BIGINT AS test_count,
       arg_min(lab_name, (-n, lab_name)) AS top_variant
FROM s GROUP BY canonical_name
