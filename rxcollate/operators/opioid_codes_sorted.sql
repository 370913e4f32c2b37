-- opioid_codes_sorted: reference statement over the snapshot_rows expressions.
SELECT row_number() OVER (ORDER BY ndc) AS pos, ndc,
  CAST(opioid AS INTEGER) AS opioid, CAST(recovery AS INTEGER) AS recovery FROM opioid_codes
