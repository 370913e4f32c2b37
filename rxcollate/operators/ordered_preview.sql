-- ordered_preview: reference statement over the snapshot_rows expressions.
SELECT CAST(row_number() OVER (ORDER BY ndc NULLS FIRST, ingredient NULLS FIRST, amount NULLS FIRST, unit NULLS FIRST) AS INTEGER) AS pos,
  ndc, ingredient, amount, unit FROM ing_dir
ORDER BY ndc NULLS FIRST, ingredient NULLS FIRST, amount NULLS FIRST, unit NULLS FIRST LIMIT 5
