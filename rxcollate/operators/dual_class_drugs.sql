-- dual_class_drugs: reference statement over the snapshot_rows expressions.
SELECT ndc, CAST(opioid AS INTEGER) AS opioid, CAST(recovery AS INTEGER) AS recovery
FROM opioid_codes WHERE opioid = 1 AND recovery = 1
