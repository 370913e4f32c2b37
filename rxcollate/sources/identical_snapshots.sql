-- identical_snapshots: reference statement over the snapshot_rows expressions.
SELECT file_id, year, kind, lower(md5) AS md5,
  first_value(file_id) OVER (PARTITION BY year, kind, lower(md5) ORDER BY manifest_pos) AS first_file_id,
  file_id <> first_value(file_id) OVER (PARTITION BY year, kind, lower(md5) ORDER BY manifest_pos) AS is_copy,
  count(*) OVER (PARTITION BY year, kind, lower(md5)) AS copies
FROM cat
