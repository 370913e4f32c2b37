-- ingredient_doses_mg: reference statement over the snapshot_rows expressions.
SELECT ndc, ingredient, amount, u AS unit, v AS amount_value,
  v * CASE u WHEN 'UG' THEN 0.001 WHEN 'MCG' THEN 0.001 WHEN 'MG' THEN 1.0 WHEN 'G' THEN 1000.0
             WHEN 'GM' THEN 1000.0 WHEN 'KG' THEN 1000000.0 END::DOUBLE AS mg
FROM (
  SELECT ndc, ingredient, amount, regexp_replace(unit, '^\s+|\s+$', '', 'g') AS u,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(amount) AS DOUBLE) END AS v
  FROM ing_dir WHERE ndc IS NOT NULL AND ingredient IS NOT NULL
)
