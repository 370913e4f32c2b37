-- capture_urls: reference statement over the snapshot_rows expressions.
SELECT source, capture_ts,
  'https://archive.example.org/web/' || capture_ts || '/https://registry.example.org/ndc/' || source AS url,
  'zips/' || capture_ts || '.' || source AS path
FROM (SELECT DISTINCT source, regexp_replace(line, '\s+$', '') AS capture_ts FROM capture_lists
      WHERE regexp_replace(line, '\s+$', '') <> '')
