-- collate_new_era: reference statement over the snapshot_rows expressions.
SELECT year, ndc, name, proprietary_name, schedule FROM prod_once
