-- wide_listing_scan: reference statement over the snapshot_rows expressions.
SELECT file_id, line_no, lookup, lblcode, prodcode, strength, produnit, rx_otc, x, tradename
FROM listing_fields WHERE layout = 'mid_listings_wide'
