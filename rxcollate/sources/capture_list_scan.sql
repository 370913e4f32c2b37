-- capture_list_scan: reference statement over the snapshot_rows expressions.
SELECT source, regexp_replace(line, '\s+$', '') AS capture_ts FROM capture_lists
WHERE regexp_replace(line, '\s+$', '') <> ''
