-- ingredient_directory: reference statement over the snapshot_rows expressions.
SELECT ndc, ingredient, amount, unit FROM ing_dir
