-- source_row_order: reference statement over the snapshot_rows expressions.
SELECT file_id, line_no, year, manifest_pos,
  row_number() OVER (ORDER BY year, manifest_pos, line_no) AS seq
FROM (SELECT DISTINCT l.file_id, l.line_no, c.year, c.manifest_pos
      FROM snapshot_lines l JOIN cat c USING (file_id)
      WHERE c.layout IS NOT NULL AND c.layout <> 'old_drugclas')
