-- unmatched_category_entries: reference statement over the snapshot_rows expressions.
SELECT category, ingredient FROM psy_matches WHERE ndc IS NULL
