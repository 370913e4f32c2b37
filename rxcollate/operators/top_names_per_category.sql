-- top_names_per_category: reference statement over the snapshot_rows expressions.
SELECT category, CAST(rank AS INTEGER) AS rank, proprietary_name, n FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, proprietary_name) AS rank
  FROM (SELECT m.category, d.proprietary_name, count(*) AS n
        FROM psy_matches m JOIN drug_dir d USING (ndc)
        WHERE d.proprietary_name IS NOT NULL GROUP BY m.category, d.proprietary_name))
WHERE rank <= 10
