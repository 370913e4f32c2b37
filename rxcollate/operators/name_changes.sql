-- name_changes: reference statement over the snapshot_rows expressions.
SELECT ndc, name, first_year, last_year FROM (
  SELECT ndc, name, min(year) AS first_year, max(year) AS last_year,
    count(*) OVER (PARTITION BY ndc) AS names
  FROM yearly_drugs WHERE name IS NOT NULL GROUP BY ndc, name)
WHERE names >= 2
