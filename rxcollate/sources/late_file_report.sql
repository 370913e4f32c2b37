-- late_file_report: reference statement over the snapshot_rows expressions.
SELECT file_id, kind, year, capture_ts, landed_at,
  CAST(floor(date_diff('second', strptime(capture_ts, '%Y%m%d%H%M%S'), landed_at) / 86400) AS BIGINT) AS delay_days
FROM cat
WHERE date_diff('second', strptime(capture_ts, '%Y%m%d%H%M%S'), landed_at) > 30 * 86400
