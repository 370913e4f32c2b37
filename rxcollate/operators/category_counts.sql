-- category_counts: reference statement over the snapshot_rows expressions.
SELECT e.category, coalesce(m.matches, 0) AS matches, e.entries
FROM (SELECT category, count(*) AS entries FROM category_entries GROUP BY category) e
LEFT JOIN (SELECT category, count(ndc) AS matches FROM psy_matches GROUP BY category) m USING (category)
