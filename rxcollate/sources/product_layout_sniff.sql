-- product_layout_sniff: reference statement over the snapshot_rows expressions.
SELECT file_id, CAST(fields AS INTEGER) AS fields,
  CASE fields WHEN 16 THEN '16' WHEN 17 THEN '17' ELSE 'other' END AS layout, header
FROM prod_sniff
