-- opioid_filter_funnel: reference statement over the snapshot_rows expressions.
SELECT * FROM (
  SELECT 1 AS stage_no, 'total' AS stage, count(*) AS rows FROM ing_dir
  UNION ALL SELECT 2, 'nine_digit_ndc', count(*) FROM ing_dir
    WHERE ndc IS NOT NULL AND length(regexp_replace(ndc, '[^0-9]', '', 'g')) = 9
  UNION ALL SELECT 3, 'has_ingredient', count(*) FROM psy_kept
  UNION ALL SELECT 4, 'has_amount', count(*) FROM row_codes
  UNION ALL SELECT 5, 'no_weight_unit', count(*) FROM row_codes
    WHERE unit IS NULL OR unit NOT IN ('UG', 'MCG', 'MG', 'G', 'GM', 'KG'))
