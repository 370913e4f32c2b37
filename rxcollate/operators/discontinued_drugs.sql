-- discontinued_drugs: reference statement over the snapshot_rows expressions.
SELECT y.ndc, y.last_year, d.name, d.proprietary_name, d.schedule
FROM (SELECT ndc, max(year) AS last_year FROM yearly_drugs GROUP BY ndc) y JOIN drug_dir d USING (ndc)
WHERE y.last_year < (SELECT max(year) FROM yearly_drugs)
