-- yearly_tables: reference statement over the snapshot_rows expressions.
SELECT DISTINCT year, ndc, ingredient, amount, unit FROM yearly_ingredients
