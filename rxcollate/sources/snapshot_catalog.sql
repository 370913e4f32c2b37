-- snapshot_catalog: reference statement over the snapshot_rows expressions.
SELECT file_id, kind, capture_ts, year,
  CASE WHEN year BETWEEN 2000 AND 2005 THEN 'old' WHEN year BETWEEN 2006 AND 2010 THEN 'mid'
       WHEN year BETWEEN 2011 AND 2018 THEN 'new' END AS era,
  layout, CASE WHEN layout IS NULL THEN 'skip' ELSE 'read' END AS action,
  kind || '/' || capture_ts || '.txt' AS path, manifest_pos
FROM cat
