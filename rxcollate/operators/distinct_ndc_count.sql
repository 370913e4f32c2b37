-- distinct_ndc_count: reference statement over the snapshot_rows expressions.
SELECT 'ingredients' AS scope, count(DISTINCT ndc) + max(CAST(ndc IS NULL AS BIGINT)) AS ndcs FROM ing_dir
UNION ALL SELECT 'opioid', count(DISTINCT ndc) FROM row_codes
UNION ALL SELECT 'psychiatric_matched', count(DISTINCT ndc) FROM psy_matches
