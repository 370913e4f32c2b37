-- category_name_counts: reference statement over the snapshot_rows expressions.
SELECT m.category, d.proprietary_name, count(*) AS n
FROM psy_matches m JOIN drug_dir d USING (ndc)
WHERE d.proprietary_name IS NOT NULL GROUP BY m.category, d.proprietary_name
