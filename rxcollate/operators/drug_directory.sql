-- drug_directory: reference statement over the snapshot_rows expressions.
SELECT ndc, name, proprietary_name, schedule FROM drug_dir
