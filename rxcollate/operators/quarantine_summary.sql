-- quarantine_summary: reference statement over the snapshot_rows expressions.
SELECT y.year, r.reason, (SELECT count(*) FROM prod_rows p WHERE p.year = y.year AND p.reject = r.reason) AS rejected,
  y.product_lines
FROM (SELECT year, count(*) AS product_lines FROM prod_rows GROUP BY year) y,
  (VALUES ('null_ndc'), ('unequal_lists')) r(reason)
