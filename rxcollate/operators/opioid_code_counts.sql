-- opioid_code_counts: reference statement over the snapshot_rows expressions.
SELECT 'opioid' AS flag, CAST(opioid AS INTEGER) AS value, count(*) AS ndcs FROM opioid_codes GROUP BY opioid
UNION ALL
SELECT 'recovery' AS flag, CAST(recovery AS INTEGER) AS value, count(*) AS ndcs FROM opioid_codes GROUP BY recovery
