-- bad_code_rejects: reference statement over the snapshot_rows expressions.
SELECT file_id, line_no, lblcode, prodcode FROM listing_codes WHERE lbl IS NULL OR prod IS NULL
