-- old_drug_class_scan: reference statement over the snapshot_rows expressions.
SELECT file_id, line_no, year,
  CASE WHEN trim(substr(t, 1, 10), p) IN (SELECT t FROM tok) THEN NULL ELSE trim(substr(t, 1, 10), p) END AS lookup,
  CASE WHEN trim(substr(t, 11, 4), p) IN (SELECT t FROM tok) THEN NULL ELSE trim(substr(t, 11, 4), p) END AS prod_class_no,
  CASE WHEN trim(substr(t, 15, 52), p) IN (SELECT t FROM tok) THEN NULL ELSE trim(substr(t, 15, 52), p) END AS drug_class
FROM fw, pad WHERE layout = 'old_drugclas'
