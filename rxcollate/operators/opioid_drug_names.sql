-- opioid_drug_names: reference statement over the snapshot_rows expressions.
SELECT o.ndc, CAST(o.opioid AS INTEGER) AS opioid, CAST(o.recovery AS INTEGER) AS recovery,
  d.name, d.proprietary_name, d.schedule
FROM opioid_codes o JOIN drug_dir d USING (ndc)
