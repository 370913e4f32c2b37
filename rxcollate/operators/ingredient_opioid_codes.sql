-- ingredient_opioid_codes: reference statement over the snapshot_rows expressions.
SELECT ndc, ingredient, amount, unit, amount_value, mg, firstword,
  CAST(opioid AS INTEGER) AS opioid, CAST(recovery AS INTEGER) AS recovery FROM row_coded
