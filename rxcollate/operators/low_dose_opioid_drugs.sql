-- low_dose_opioid_drugs: reference statement over the snapshot_rows expressions.
SELECT o.ndc, CAST(o.opioid AS INTEGER) AS code
FROM opioid_codes o WHERE o.ndc IN (SELECT ndc FROM row_coded WHERE opioid = -1)
