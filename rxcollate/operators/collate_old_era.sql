-- collate_old_era: reference statement over the snapshot_rows expressions.
SELECT year, ndc, name, proprietary_name, schedule FROM fixed_drugs WHERE year BETWEEN 2000 AND 2005
