-- era_row_counts: reference statement over the snapshot_rows expressions.
SELECT coalesce(d.year, i.year) AS year, coalesce(d.drug_rows, 0) AS drug_rows,
  coalesce(d.distinct_ndcs, 0) AS distinct_ndcs, coalesce(i.ingredient_rows, 0) AS ingredient_rows
FROM (SELECT year, count(*) AS drug_rows, count(DISTINCT ndc) AS distinct_ndcs FROM yearly_drugs GROUP BY year) d
FULL JOIN (SELECT year, count(*) AS ingredient_rows FROM yearly_ingredients GROUP BY year) i USING (year)
