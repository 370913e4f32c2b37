-- unit_counts: reference statement over the snapshot_rows expressions.
SELECT unit, count(*) AS count FROM row_coded WHERE unit IS NOT NULL GROUP BY unit
