-- category_drug_matches: reference statement over the snapshot_rows expressions.
SELECT m.category, m.ingredient, m.ndc, d.name, d.proprietary_name
FROM psy_matches m JOIN drug_dir d USING (ndc)
