-- labeler_product_counts: reference statement over the snapshot_rows expressions.
SELECT substr(d.ndc, 1, 5) AS labeler, count(*) AS ndcs, coalesce(sum(i.n), 0) AS ingredient_rows
FROM drug_dir d LEFT JOIN (SELECT ndc, count(*) AS n FROM ing_dir GROUP BY ndc) i USING (ndc)
WHERE regexp_full_match(d.ndc, '[0-9]{9}')
GROUP BY substr(d.ndc, 1, 5)
