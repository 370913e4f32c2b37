-- recovery_drug_names: reference statement over the snapshot_rows expressions.
SELECT r.ndc, r.ingredient, d.name, d.proprietary_name
FROM (SELECT DISTINCT ndc, ingredient FROM row_coded WHERE recovery = 1) r LEFT JOIN drug_dir d USING (ndc)
