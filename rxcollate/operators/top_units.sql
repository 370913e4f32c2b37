-- top_units: reference statement over the snapshot_rows expressions.
SELECT CAST(row_number() OVER (ORDER BY count DESC, unit) AS INTEGER) AS rank, unit, count
FROM (SELECT unit, count(*) AS count FROM row_coded WHERE unit IS NOT NULL GROUP BY unit)
ORDER BY count DESC, unit LIMIT 20
